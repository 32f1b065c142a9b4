WITH contacts AS (
    SELECT business_id, date_trunc('month', timezone('UTC', created_at))::DATE AS month_start, count(*) AS filed
    FROM support_tickets JOIN {{listings}} ON ticket_id = id
    WHERE business_id IS NOT NULL
    GROUP BY ALL
), sales AS (
    SELECT
        entity_id AS business_id, date_trunc('month', created_at)::DATE AS month_start,
        count(DISTINCT order_id) AS placed, count(DISTINCT order_id) FILTER (status = 'paid') AS paid
    FROM fct_orders
    WHERE entity_id IS NOT NULL AND created_at IS NOT NULL
    GROUP BY ALL
)
SELECT
    business_id, month_start, coalesce(filed, 0) AS tickets, coalesce(placed, 0) AS all_orders,
    coalesce(paid, 0) AS paid_orders, paid / placed AS paid_share, 1000 * tickets / placed AS tickets_per_1000_orders
FROM contacts FULL JOIN sales USING (business_id, month_start)
