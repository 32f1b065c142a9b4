WITH categories AS (SELECT unnest({{category_names}}) AS name), used AS (
    SELECT name, ticket_id, date_trunc('week', timezone('UTC', created_at)) AS monday
    FROM {{technical_issues}} JOIN support_tickets ON id = ticket_id JOIN categories ON lower(name) = folded_category
), weeks AS (
    SELECT unnest({{category_names}}) AS name, monday
    FROM (SELECT unnest(generate_series(min(monday), max(monday), INTERVAL 7 DAY)) AS monday FROM used)
), counts AS (
    SELECT name AS category, monday::DATE AS week_start, count(DISTINCT ticket_id) AS tickets
    FROM weeks LEFT JOIN used USING (name, monday)
    GROUP BY ALL
)
SELECT
    *,
    tickets - lag(tickets) OVER (PARTITION BY category ORDER BY week_start) AS weekly_change,
    avg(tickets) OVER (PARTITION BY category ORDER BY week_start ROWS 3 PRECEDING) AS moving_mean
FROM counts
