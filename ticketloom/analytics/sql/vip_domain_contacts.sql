SELECT
    business_id,
    u.entity_id AS user_id,
    string_split(main_email, '@')[2] AS domain,
    u.entity_email AS email,
    EXISTS (
        FROM bridge_business_users m JOIN dim_users member ON member.entity_id = m.user_id
        WHERE m.business_id = vip.business_id AND member.entity_email = u.entity_email
    ) AS already_listed
FROM {{vip_ranking}} vip JOIN dim_users u ON string_split(u.entity_email, '@')[2] = string_split(main_email, '@')[2]
WHERE u.deleted_at IS NULL
