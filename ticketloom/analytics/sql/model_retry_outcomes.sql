WITH attempts AS (
    SELECT *
    FROM {{parsed_calls}}
    QUALIFY call_no <= least(5, min(call_no) FILTER (readable) OVER (PARTITION BY stage, ticket_id))
)
SELECT
    stage,
    ticket_id,
    if(arg_max(readable, call_no), 'ok', 'failed') AS status,
    count(*)::INTEGER AS attempts,
    max(call_id) FILTER (readable) AS answer_call_id,
    (count(*) FILTER (http_status = 429))::INTEGER AS rate_limited,
    (count(*) FILTER (http_status = 200 AND NOT readable))::INTEGER AS parse_errors,
    (count(*) FILTER (coalesce(http_status, 0) NOT IN (200, 429)))::INTEGER AS transport_errors,
    (10 * count(*) - 10)::INTEGER AS wait_seconds
FROM attempts
GROUP BY ALL
