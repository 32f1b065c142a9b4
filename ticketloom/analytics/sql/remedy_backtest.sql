WITH written AS MATERIALIZED (
    SELECT *, written_at < TIMESTAMPTZ '2025-01-01 00:00:00+00' AS is_earlier FROM {{closing_sentences}}
), learnt AS (
    FROM written WHERE is_earlier
), tested AS (
    SELECT DISTINCT ticket_id, component
    FROM {{technical_issues}} JOIN written USING (ticket_id)
    WHERE component != '' AND NOT is_earlier
)
SELECT
    component,
    count(DISTINCT remedy_no) AS remedies,
    count(DISTINCT ticket_id) AS tickets,
    count(DISTINCT ticket_id) FILTER (NOT is_earlier AND remedy_no = 1) AS first_fits,
    count(DISTINCT ticket_id) FILTER (NOT is_earlier) AS any_fits
FROM tested LEFT JOIN {{ranked_remedies}} USING (component) LEFT JOIN written USING (ticket_id, remedy)
GROUP BY component
