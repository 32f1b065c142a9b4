SELECT
    ['cell', 'category', 'segment', 'total'][grouping(standard, business_type) + 1] AS grain,
    standard AS category,
    business_type,
    count(*) AS issue_count,
    count(DISTINCT ticket_id) AS tickets,
    count(DISTINCT business_id) AS businesses
FROM (
    SELECT *, coalesce(name, 'Unrecognized') AS standard
    FROM {{technical_issues}} LEFT JOIN (SELECT unnest({{category_names}}) AS name) ON lower(name) = folded_category
)
GROUP BY CUBE (standard, business_type)
HAVING count(*) > 0
