SELECT
    coalesce(segment, 'total') AS business_type,
    count(business_id) AS businesses,
    count(*) FILTER (directory.order_count = 0) AS without_orders,
    coalesce(sum(directory.order_count), 0)::BIGINT AS order_count,
    coalesce(sum(len(role_emails)), 0)::BIGINT AS emails,
    coalesce(avg(len(role_emails)), 0) AS mean_emails
FROM (SELECT unnest({{segment_names}}) AS segment) LEFT JOIN {{business_directory}} directory ON type = segment
GROUP BY ROLLUP (segment)
