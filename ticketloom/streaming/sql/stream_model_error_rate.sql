WITH windowed AS (
    SELECT *, to_timestamp(10800 * (floor(epoch(called_at) / 10800) - unnest([0, 1]))) AS window_start
    FROM (SELECT DISTINCT * FROM model_calls)
)
SELECT
    provider,
    window_start,
    count(*) AS calls,
    count(*) FILTER (http_status = 429) AS rate_limited,
    count(*) FILTER (http_status IS DISTINCT FROM 200) AS failed_calls,
    failed_calls / calls AS failure_rate,
    max(latency_ms) AS max_latency_ms
FROM windowed
GROUP BY provider, window_start
