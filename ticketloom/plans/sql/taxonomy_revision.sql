WITH carried AS (
    SELECT DISTINCT id, raw_tag AS phrase, reviewed_tags
    FROM {{raw_tag_mentions}} JOIN support_tickets ON id = ticket_id
    WHERE reviewed_tags IS NOT NULL
), evidence AS (
    SELECT
        tag_name, phrase,
        count(id) AS reviewed_tickets,
        count(id) FILTER (list_contains(reviewed_tags, tag_name)) AS agreeing_tickets
    FROM issue_taxonomy
    CROSS JOIN (SELECT phrase FROM carried UNION SELECT phrase FROM {{tag_phrases}})
    LEFT JOIN carried USING (phrase)
    GROUP BY ALL
), judged AS (
    SELECT *, times_listed IS NOT NULL AS stood, if(reviewed_tickets >= 3, 2 * agreeing_tickets > reviewed_tickets, stood) AS stands
    FROM evidence LEFT JOIN {{tag_phrases}} USING (tag_name, phrase)
)
SELECT tag_name, phrase, if(stood, if(stands, 'kept', 'dropped'), 'added') AS action, reviewed_tickets, agreeing_tickets
FROM judged
WHERE stood OR stands
