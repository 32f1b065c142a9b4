SELECT
    row_number() OVER (ORDER BY amount DESC NULLS LAST, business_id)::INTEGER AS vip_rank,
    business_id, entity_email AS main_email, order_count, amount::DOUBLE AS total_amount_eur
FROM {{recent_volume}} JOIN dim_businesses ON entity_id = business_id
QUALIFY vip_rank <= 25
