WITH claims AS (SELECT *, unnest(role_emails || [main_email]) AS email FROM {{business_directory}})
SELECT id AS ticket_id, business_id, type AS business_type, order_count AS business_order_count, subject
FROM support_tickets JOIN claims ON lower(trim(email, {{white_space}})) = lower(trim(requester_email, {{white_space}}))
WHERE trim(email, {{white_space}}) != ''
QUALIFY row_number() OVER (PARTITION BY id ORDER BY list_position({{segment_names}}, type), business_id) = 1
