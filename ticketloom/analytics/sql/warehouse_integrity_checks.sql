WITH businesses AS (
    SELECT *, regexp_full_match(entity_email, format('[^@{0}]+@[^@{0}]+', {{white_space}})) IS NOT TRUE AS bad_email
    FROM dim_businesses
), users AS (
    SELECT
        *,
        regexp_full_match(entity_email, format('[^@{0}]+@[^@{0}]+', {{white_space}})) IS NOT TRUE AS bad_email,
        nullif(lower(trim(entity_email, {{white_space}})), '') AS email,
        count(email) OVER (PARTITION BY email) > 1 AS shared
    FROM dim_users
), checks (checked_rows, failed) AS (
    SELECT count(*), MAP {
        'order_unknown_business': count(*) - count(*) FILTER (entity_id IN (SELECT entity_id FROM businesses)),
        'order_repeated': count(*) - count(DISTINCT order_id),
        'order_status_variant': count(*) FILTER (lower(trim(status, {{white_space}})) = 'paid' AND status != 'paid'),
        'paid_order_incomplete': count(*) FILTER (status = 'paid' AND (created_at IS NULL OR pay_amount_eur IS NULL))
    } FROM fct_orders
    UNION ALL
    SELECT count(*), MAP {
        'business_null_status': count(*) - count(verification_status),
        'business_success_undated':
            count(*) FILTER (verification_status = 'success' AND verification_success_at IS NULL),
        'business_bad_email': count(*) FILTER (bad_email)
    } FROM businesses
    UNION ALL
    SELECT count(*), MAP {'user_bad_email': count(*) FILTER (bad_email), 'user_shared_email': count(*) FILTER (shared)}
    FROM users
    UNION ALL
    SELECT count(*), MAP {
        'membership_unknown_business': count(*) - count(*) FILTER (business_id IN (SELECT entity_id FROM businesses)),
        'membership_unknown_user': count(*) - count(*) FILTER (user_id IN (SELECT entity_id FROM users)),
        'membership_repeated': count(*) - count(DISTINCT (business_id, user_id, roles))
    } FROM bridge_business_users
)
SELECT unnest(map_keys(failed)) AS check_name, checked_rows, unnest(map_values(failed)) AS failed_rows FROM checks
