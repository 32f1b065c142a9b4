WITH fresh AS (
    SELECT issues.*, tag_names
    FROM {{listed_issues}} issues LEFT JOIN (FROM {{answers}} WHERE stage = 'tag') USING (ticket_id)
    WHERE ticket_id IN (SELECT ticket_id FROM {{reanalysis_queue}} JOIN support_tickets ON id = ticket_id)
        AND (raw_discovery_tags = '' OR tag_names IS NOT NULL)
), earlier AS (
    SELECT 'issue' AS report, ticket_id, row_no AS entry_no, false AS is_new, * EXCLUDE (row_no, ticket_id)
    FROM {{report_text}}
    UNION ALL
    SELECT 'final', ticket_id, record_no, false, * EXCLUDE (record_no, ticket_id) FROM {{report_csv_import}}
)
FROM earlier WHERE ticket_id NOT IN (SELECT ticket_id FROM fresh)
UNION ALL
SELECT 'issue', ticket_id, issue_no, true, * EXCLUDE (ticket_id, issue_no, tag_names) FROM fresh
UNION ALL
SELECT 'final', ticket_id, issue_no, true, * EXCLUDE (ticket_id, issue_no, tag_names) REPLACE (tag_names AS subcategory)
FROM fresh
WHERE raw_discovery_tags != ''
