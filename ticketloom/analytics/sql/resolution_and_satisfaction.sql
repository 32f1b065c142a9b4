WITH outcomes AS (
    SELECT DISTINCT
        business_type, folded_category, ticket_id, satisfaction,
        if(solved_at >= created_at, (epoch_us(solved_at) - epoch_us(created_at)) / 3600e6, NULL) AS hours
    FROM {{technical_issues}} JOIN support_tickets ON id = ticket_id
)
SELECT
    business_type,
    folded_category AS category,
    count(*) AS tickets,
    count(hours) AS solved_tickets,
    quantile_cont(hours, 0.5) AS median_hours,
    quantile_cont(hours, 0.9) AS p90_hours,
    count(*) FILTER (satisfaction IN ('good', 'bad')) AS rated_tickets,
    count(*) FILTER (satisfaction = 'good') / nullif(rated_tickets, 0) AS good_share
FROM outcomes
GROUP BY business_type, folded_category
