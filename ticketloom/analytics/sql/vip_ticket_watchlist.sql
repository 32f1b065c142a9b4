SELECT
    vip_rank,
    business_id,
    id AS ticket_id,
    priority,
    (DATE '2025-07-01' - timezone('UTC', created_at)::DATE)::INTEGER AS days_open,
    (
        SELECT count(*)
        FROM {{technical_issues}} issues
        WHERE issues.ticket_id = id AND unresolved AND row_no IN (SELECT row_no FROM {{issue_report_compaction}})
    ) AS unresolved_issues
FROM {{vip_ranking}} JOIN {{listings}} listings USING (business_id) JOIN support_tickets ON id = listings.ticket_id
WHERE solved_at IS NULL
