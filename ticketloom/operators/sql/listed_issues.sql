SELECT ticket_id, issue_no, business_id, business_type, business_order_count, issues.* EXCLUDE (ticket_id, issue_no)
FROM {{extracted_issues}} issues JOIN {{listings}} USING (ticket_id)
