WITH compared AS (
    SELECT ticket_id, reviewed_tags
    FROM {{answers}} JOIN support_tickets ON id = ticket_id
    WHERE stage = 'tag' AND reviewed_tags IS NOT NULL
), outcomes AS (
    FROM (SELECT *, true AS given FROM {{ticket_tags}} SEMI JOIN compared USING (ticket_id))
    FULL JOIN (SELECT DISTINCT ticket_id, unnest(reviewed_tags) AS tag_name, true AS expected FROM compared)
        USING (ticket_id, tag_name)
)
SELECT
    tag_name,
    count(*) FILTER (given AND expected) AS true_positives,
    count(given) - true_positives AS false_positives,
    count(expected) - true_positives AS false_negatives,
    true_positives / nullif(count(given), 0) AS tag_precision,
    true_positives / nullif(count(expected), 0) AS tag_recall
FROM issue_taxonomy LEFT JOIN outcomes USING (tag_name)
GROUP BY tag_name
