WITH contacts AS (
    SELECT entity_id AS business_id, entity_email, true AS is_main FROM dim_businesses
    UNION ALL
    SELECT business_id, entity_email, false
    FROM bridge_business_users JOIN dim_users ON entity_id = user_id
    WHERE business_id IN (SELECT entity_id FROM dim_businesses)
)
SELECT
    lower(trim(entity_email, {{white_space}})) AS email,
    count(DISTINCT business_id) AS business_count,
    count(*) FILTER (is_main) AS main_email_count,
    list_sort(list(DISTINCT business_id)) AS business_ids
FROM contacts
WHERE email != ''
GROUP BY ALL
HAVING business_count >= 2
