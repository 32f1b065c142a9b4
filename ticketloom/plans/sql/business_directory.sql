WITH by_role AS (
    SELECT business_id, list(user_email ORDER BY contact_no) AS emails FROM {{business_role_contacts}} GROUP BY ALL
), by_domain AS (
    SELECT business_id, list(email ORDER BY email) AS emails
    FROM {{vip_domain_contacts}}
    WHERE NOT already_listed
    GROUP BY ALL
)
SELECT
    business_id, type, main_email,
    coalesce(by_role.emails, []) || coalesce(by_domain.emails, []) AS role_emails,
    order_count, total_amount_eur,
    replace(strftime(timezone('UTC', CASE type
        WHEN 'verified' THEN verification_success_at
        WHEN 'previously_verified' THEN verification_first_success_at
    END), '%Y-%m-%dT%H:%M:%S.%f+00:00'), '.000000', '') AS verification_date
FROM {{segments}} LEFT JOIN by_role USING (business_id) LEFT JOIN by_domain USING (business_id)
