WITH versions AS (
    SELECT id AS ticket_id, requester_id, requester_email, subject, status, updated_at, NULL AS line_no
    FROM support_tickets
    UNION ALL
    SELECT ticket_id, requester_id, requester_email, subject, status, updated_at, line_no
    FROM {{well_formed_lines}}
    WHERE ticket_id IS NOT NULL
)
SELECT
    * EXCLUDE (line_no),
    CASE
        WHEN line_no IS NULL THEN 'kept'
        WHEN ticket_id IN (SELECT id FROM support_tickets) THEN 'updated'
        ELSE 'inserted'
    END AS action
FROM versions
QUALIFY row_number() OVER (PARTITION BY ticket_id ORDER BY updated_at DESC NULLS LAST, line_no DESC NULLS FIRST) = 1
