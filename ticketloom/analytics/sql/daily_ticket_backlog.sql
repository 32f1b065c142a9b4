WITH used AS (
    SELECT
        business_type,
        timezone('UTC', created_at)::DATE AS opened_on,
        if(solved_at IS NULL, NULL, greatest(opened_on, timezone('UTC', solved_at)::DATE)) AS closed_on
    FROM support_tickets JOIN {{listings}} ON ticket_id = id
), days AS (
    SELECT unnest(generate_series(min(opened_on), max(coalesce(closed_on, opened_on)), INTERVAL 1 DAY))::DATE
        AS backlog_day
    FROM used
)
SELECT
    business_type,
    backlog_day,
    count(*) FILTER (opened_on = backlog_day) AS opened,
    count(*) FILTER (closed_on = backlog_day) AS closed,
    count(*) FILTER (opened_on <= backlog_day AND (closed_on IS NULL OR closed_on > backlog_day)) AS backlog
FROM (SELECT unnest({{segment_names}}) AS business_type, backlog_day FROM days) LEFT JOIN used USING (business_type)
GROUP BY ALL
