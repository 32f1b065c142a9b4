WITH judged AS (
    SELECT provider, reviewed_category, CASE
        WHEN len(issues) = 0 THEN 'none'
        WHEN list_contains({{category_names}}, issues[1] ->> 'category') THEN issues[1] ->> 'category'
        ELSE 'invalid'
    END AS model_category
    FROM {{answers}} JOIN support_tickets ON id = ticket_id
    WHERE stage = 'extract' AND complete AND reviewed_category IS NOT NULL
)
SELECT *, count(*) AS tickets, count(*) / sum(count(*)) OVER (PARTITION BY provider, reviewed_category) AS share
FROM judged
GROUP BY provider, reviewed_category, model_category
