WITH calls AS (
    SELECT *, row_number() OVER (PARTITION BY ticket_id ORDER BY call_id) AS attempt_no
    FROM {{parse_analysis_replies}} JOIN (SELECT DISTINCT call_id, http_status, reply FROM model_calls) USING (call_id)
), budget AS (
    SELECT ticket_id, unnest([1, 2, 3, 4, 5]) AS attempt_no FROM {{listings}} JOIN support_tickets ON id = ticket_id
), attempts AS (
    SELECT *, coalesce(verdict IN ('complete', 'incomplete'), false) OR attempt_no = 5 AS is_last
    FROM budget LEFT JOIN calls USING (ticket_id, attempt_no)
)
SELECT ticket_id, attempt_no, http_status, reply, coalesce(verdict, 'no_reply') AS verdict, is_last
FROM attempts
QUALIFY attempt_no <= min(attempt_no) FILTER (is_last) OVER (PARTITION BY ticket_id)
