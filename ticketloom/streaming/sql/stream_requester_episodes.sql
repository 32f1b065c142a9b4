WITH gaps AS (
    SELECT
        *,
        epoch_us(created_at) - lag(epoch_us(created_at)) OVER (PARTITION BY requester_id ORDER BY created_at) AS gap
    FROM support_tickets
    WHERE requester_id IS NOT NULL
), numbered AS (
    SELECT *, count(*) FILTER (gap > 72 * 3600e6) OVER (PARTITION BY requester_id ORDER BY created_at) AS episode
    FROM gaps
)
SELECT
    requester_id, min(created_at) AS started_at, max(created_at) AS ended_at,
    count(*) AS tickets, count(*) FILTER (priority = 'urgent') AS urgent_tickets
FROM numbered
GROUP BY requester_id, episode
