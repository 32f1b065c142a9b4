WITH waiting AS (
    SELECT component, ticket_id, business_id, created_at AS opened_at
    FROM {{technical_issues}} JOIN support_tickets ON id = ticket_id
    WHERE unresolved AND component != '' AND business_id IS NOT NULL AND solved_at IS NULL
), volumes AS (
    SELECT component, sum(pay_amount_eur) AS amount
    FROM (SELECT DISTINCT component, business_id FROM waiting)
    JOIN (SELECT DISTINCT * FROM fct_orders) ON entity_id = business_id
    WHERE status = 'paid' AND created_at >= DATE '2024-07-01'
    GROUP BY ALL
)
SELECT
    component, count(DISTINCT ticket_id) AS open_tickets, count(DISTINCT business_id) AS businesses,
    min(opened_at) AS oldest_open_at, coalesce(amount, 0) AS volume_eur
FROM waiting LEFT JOIN volumes USING (component)
GROUP BY ALL
