SELECT
    provider,
    stage,
    count(*) AS calls,
    count(*) FILTER (readable) / count(*) AS readable_share,
    count(*) FILTER (http_status = 429) / count(*) AS rate_limited_share,
    quantile_cont(latency_ms, 0.5) AS median_latency_ms,
    quantile_cont(latency_ms, 0.95) AS p95_latency_ms
FROM {{parsed_calls}} JOIN (SELECT DISTINCT call_id, latency_ms FROM model_calls) USING (call_id)
GROUP BY ALL
