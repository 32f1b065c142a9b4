WITH dated AS (
    SELECT *, analysed_at = max(analysed_at) OVER (PARTITION BY ticket_id) AS is_latest FROM issue_rows
), kept AS (
    SELECT min(row_no) AS row_no, * EXCLUDE (row_no, is_latest), count(*) AS times_written
    FROM dated
    WHERE is_latest
    GROUP BY ALL
)
SELECT *, (SELECT count(*) FROM dated WHERE dated.ticket_id = kept.ticket_id AND NOT is_latest) AS superseded_rows
FROM kept
