-- Walks through each ticket's calls one at a time. `spent` counts the calls of the run under way.
WITH RECURSIVE calls AS (SELECT * FROM {{parsed_calls}} WHERE stage = 'extract'), walk AS (
    SELECT ticket_id, call_no, readable, complete, 1 AS runs, 1 AS spent FROM calls WHERE call_no = 1
    UNION ALL
    SELECT
        calls.ticket_id, calls.call_no, calls.readable, calls.complete,
        if(walk.readable OR spent = 5, runs + 1, runs),
        if(walk.readable OR spent = 5, 1, spent + 1)
    FROM walk JOIN calls ON calls.ticket_id = walk.ticket_id AND calls.call_no = walk.call_no + 1
    WHERE NOT walk.complete
)
SELECT
    ticket_id,
    if(walk.complete, 'done', 'pending') AS status,
    runs,
    call_no::INTEGER AS calls_used,
    if(walk.complete, call_id, NULL) AS answer_call_id,
    if(walk.complete, len(issues), NULL)::INTEGER AS issue_count
FROM walk JOIN calls USING (ticket_id, call_no)
QUALIFY call_no = max(call_no) OVER (PARTITION BY ticket_id)
