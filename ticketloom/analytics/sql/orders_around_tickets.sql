WITH reported AS (
    SELECT DISTINCT ticket_id, business_id, timezone('UTC', created_at)::DATE AS ticket_day
    FROM {{technical_issues}} JOIN support_tickets ON id = ticket_id
    WHERE business_id IS NOT NULL
)
SELECT
    reported.*,
    count(*) FILTER (ticket_day - created_at BETWEEN 1 AND 7) AS orders_before,
    count(*) FILTER (created_at - ticket_day BETWEEN 1 AND 7) AS orders_after,
    coalesce(sum(pay_amount_eur) FILTER (ticket_day - created_at BETWEEN 1 AND 7), 0) AS eur_before,
    coalesce(sum(pay_amount_eur) FILTER (created_at - ticket_day BETWEEN 1 AND 7), 0) AS eur_after,
    max(created_at) FILTER (created_at < ticket_day) AS last_paid_on
FROM reported LEFT JOIN (SELECT DISTINCT * FROM fct_orders WHERE status = 'paid') ON entity_id = business_id
GROUP BY ALL
