SELECT id AS ticket_id, business_type, business_id, business_order_count, subject
FROM ticket_metadata
WHERE id IS NOT NULL AND list_contains({{segment_names}}, business_type)
QUALIFY row_number() OVER (PARTITION BY id ORDER BY list_position({{segment_names}}, business_type), row_no) = 1
