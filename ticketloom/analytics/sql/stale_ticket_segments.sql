SELECT ticket_id, business_id, business_type AS listed_type, type AS current_type, CASE
    WHEN business_id IS NULL THEN 'no_business'
    WHEN business_id NOT IN (SELECT entity_id FROM dim_businesses) THEN 'unknown_business'
    WHEN type IS NULL THEN 'no_segment'
    ELSE 'moved'
END AS reason
FROM {{listings}} LEFT JOIN {{segments}} USING (business_id)
WHERE type IS NULL OR type != business_type
