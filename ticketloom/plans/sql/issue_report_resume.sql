SELECT *
FROM {{listed_issues}}
WHERE ticket_id IN (SELECT id FROM support_tickets) AND ticket_id NOT IN (SELECT ticket_id FROM issue_rows)
