SELECT
    timezone('UTC', analysed_at)::DATE AS issue_day, folded_category AS category, business_type,
    count(*) AS issue_count, count(DISTINCT ticket_id) AS tickets
FROM {{technical_issues}}
GROUP BY ALL
