WITH affected AS (
    SELECT tag_name, business_id, bool_or(business_type = 'vip') AS is_vip, max(business_order_count) AS orders
    FROM {{report_text}} JOIN {{ticket_tags}} USING (ticket_id)
    WHERE business_id IS NOT NULL AND raw_discovery_tags != ''
    GROUP BY ALL
), totals AS (
    SELECT
        tag_name, count(*) FILTER (is_vip) AS vip_businesses, count(*) AS businesses,
        coalesce(sum(orders), 0)::BIGINT AS affected_orders
    FROM affected
    GROUP BY ALL
)
SELECT row_number() OVER (ORDER BY vip_businesses DESC, affected_orders DESC, tag_name)::INTEGER AS priority_rank, *
FROM totals
