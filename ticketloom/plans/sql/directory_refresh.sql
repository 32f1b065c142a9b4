WITH volume AS (
    SELECT
        entity_id,
        count(*) AS order_count,
        row_number() OVER (ORDER BY sum(pay_amount_eur) DESC NULLS LAST, entity_id) <= 25 AS is_vip
    FROM fct_orders JOIN dim_businesses USING (entity_id)
    WHERE status = 'paid' AND created_at >= DATE '2024-01-01' AND loaded_at < TIMESTAMPTZ '2025-01-01 00:00:00+00'
    GROUP BY entity_id
), earlier AS (
    SELECT
        entity_id AS business_id,
        CASE
            WHEN is_vip THEN 'vip'
            WHEN verification_status = 'success' THEN 'verified'
            WHEN verification_first_success_at IS NOT NULL THEN 'previously_verified'
            ELSE 'unverified'
        END AS old_type,
        coalesce(order_count, 0) AS old_order_count
    FROM dim_businesses LEFT JOIN volume USING (entity_id)
    WHERE is_vip OR (
        verification_status IS NOT NULL AND (deleted_at IS NULL OR deleted_at >= TIMESTAMPTZ '2025-01-01 00:00:00+00')
    )
)
SELECT
    business_id,
    CASE
        WHEN old_type IS NULL THEN 'inserted'
        WHEN type IS NULL THEN 'deleted'
        WHEN old_type = type AND old_order_count = order_count THEN 'unchanged'
        ELSE 'updated'
    END AS action,
    old_type, type AS new_type, old_order_count, order_count AS new_order_count
FROM earlier FULL JOIN {{segments}} USING (business_id)
