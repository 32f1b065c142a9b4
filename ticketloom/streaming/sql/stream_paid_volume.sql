SELECT
    entity_id AS business_id, date_trunc('month', created_at)::DATE AS month_start,
    count(*) AS paid_orders, coalesce(sum(pay_amount_eur), 0) AS volume_eur
FROM (SELECT DISTINCT * FROM fct_orders)
WHERE status = 'paid' AND entity_id IS NOT NULL AND created_at IS NOT NULL
GROUP BY ALL
