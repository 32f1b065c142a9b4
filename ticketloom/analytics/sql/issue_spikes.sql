WITH daily AS (
    SELECT
        component, timezone('UTC', created_at)::DATE AS ticket_day,
        count(DISTINCT ticket_id) AS tickets, count(DISTINCT business_id) AS businesses
    FROM {{technical_issues}} JOIN support_tickets ON id = ticket_id
    WHERE component != ''
    GROUP BY ALL
), compared AS (
    SELECT *, (
        SELECT coalesce(sum(past.tickets), 0)
        FROM daily past
        WHERE past.component = daily.component AND daily.ticket_day - past.ticket_day BETWEEN 1 AND 28
    ) AS earlier
    FROM daily
)
SELECT * EXCLUDE (earlier), earlier / 28 AS baseline, tickets >= 3 AND 28 * tickets >= 3 * earlier AS is_spike
FROM compared
