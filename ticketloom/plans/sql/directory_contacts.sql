WITH entries AS (
    SELECT business_id, type, generate_subscripts(role_emails, 1) AS contact_no, unnest(role_emails) AS email
    FROM {{business_directory}}
), roles AS (
    SELECT business_id, count(*) AS held FROM {{business_role_contacts}} GROUP BY ALL
)
SELECT business_id, contact_no, type AS business_type, if(contact_no <= held, 'role', 'domain') AS source, email
FROM entries LEFT JOIN roles USING (business_id)
