SELECT
    ticket_id, line_no, status, updated_at, len(comments)::INTEGER AS comment_count,
    count(*) OVER (PARTITION BY ticket_id) AS lines_seen
FROM {{well_formed_lines}}
WHERE ticket_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY ticket_id ORDER BY updated_at DESC NULLS LAST, line_no DESC) = 1
