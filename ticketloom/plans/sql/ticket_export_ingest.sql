WITH lines AS {{well_formed_lines}}, loaded AS (SELECT * FROM lines WHERE ticket_id IS NOT NULL)
SELECT
    line_no,
    CASE
        WHEN ticket_id IS NOT NULL THEN 'loaded'
        WHEN line_no IN (SELECT line_no FROM lines) THEN 'no_id'
        ELSE 'rejected'
    END AS outcome,
    ticket_id, requester_id, updated_at,
    len(comments)::INTEGER AS comment_count,
    len([1 FOR entry IN comments IF (entry ->> 'body') IS NULL])::INTEGER AS bodiless_count
FROM ticket_lines LEFT JOIN loaded USING (line_no)
