SELECT
    entity_id AS business_id, entity_email AS main_email, verification_success_at AS verified_at,
    max(created_at) AS last_paid_on
FROM dim_businesses LEFT JOIN (FROM fct_orders WHERE status = 'paid') USING (entity_id)
WHERE verification_status = 'success' AND deleted_at IS NULL
GROUP BY ALL
HAVING count(*) FILTER (created_at >= DATE '2024-07-01') = 0
