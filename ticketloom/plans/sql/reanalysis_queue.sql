WITH analysed AS (
    SELECT ticket_id, max(analysed_at) AS last_analysed_at, count(*) AS stale_rows FROM issue_rows GROUP BY ALL
)
SELECT ticket_id, last_analysed_at, count(*) AS new_comments, max(created_at) AS last_comment_at, stale_rows
FROM analysed JOIN (SELECT DISTINCT * FROM ticket_comments) USING (ticket_id)
WHERE created_at > last_analysed_at AND trim(body, {{white_space}}) != ''
GROUP BY ALL
