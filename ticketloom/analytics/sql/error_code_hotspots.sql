WITH coded AS (
    SELECT *, count(DISTINCT ticket_id) OVER (PARTITION BY component) AS total
    FROM {{technical_issues}}
    WHERE component != '' AND folded_code != ''
)
SELECT
    component,
    row_number() OVER (PARTITION BY component ORDER BY count(DISTINCT ticket_id) DESC, folded_code)::INTEGER
        AS code_rank,
    folded_code AS error_code,
    count(DISTINCT ticket_id) AS tickets,
    count(DISTINCT business_id) AS businesses,
    count(DISTINCT ticket_id) / total AS share
FROM coded
GROUP BY component, folded_code, total
QUALIFY code_rank <= 3
