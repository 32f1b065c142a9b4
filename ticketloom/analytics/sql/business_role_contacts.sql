SELECT
    business_id,
    row_number() OVER (PARTITION BY business_id ORDER BY roles NULLS FIRST, user_id)::INTEGER AS contact_no,
    type AS business_type, roles, user_id, entity_email AS user_email, main_email AS business_email
FROM bridge_business_users JOIN dim_users ON entity_id = user_id JOIN {{segments}} USING (business_id)
WHERE type != 'unverified'
