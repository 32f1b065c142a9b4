SELECT entity_id AS business_id, count(*) AS order_count, sum(pay_amount_eur) AS amount
FROM fct_orders
WHERE status = 'paid' AND created_at >= DATE '2024-07-01'
GROUP BY ALL
