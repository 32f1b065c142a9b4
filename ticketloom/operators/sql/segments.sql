SELECT
    b.entity_id AS business_id,
    CASE
        WHEN vip.business_id IS NOT NULL THEN 'vip'
        WHEN verification_status = 'success' THEN 'verified'
        WHEN verification_first_success_at IS NOT NULL THEN 'previously_verified'
        ELSE 'unverified'
    END AS type,
    entity_email AS main_email,
    coalesce(volume.order_count, 0) AS order_count,
    vip.total_amount_eur,
    verification_success_at,
    verification_first_success_at
FROM dim_businesses b
LEFT JOIN {{recent_volume}} volume ON volume.business_id = b.entity_id
LEFT JOIN {{vip_ranking}} vip ON vip.business_id = b.entity_id
WHERE vip.business_id IS NOT NULL OR (deleted_at IS NULL AND verification_status IS NOT NULL)
