SELECT
    ticket_id, issue_no, business_id, business_type, business_order_count, issues.summary, raw_discovery_tags,
    category, tag_names AS subcategory, error_code, affected_component
FROM {{segment_ticket_files}} JOIN {{extracted_issues}} issues USING (ticket_id) JOIN {{answers}} USING (ticket_id)
WHERE stage = 'tag' AND raw_discovery_tags != ''
