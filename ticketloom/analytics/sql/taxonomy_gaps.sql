WITH unlisted AS (FROM {{raw_tag_mentions}} WHERE raw_tag NOT IN (SELECT phrase FROM {{tag_phrases}})), best AS (
    SELECT raw_tag, tag_name, count(DISTINCT ticket_id) AS votes
    FROM unlisted JOIN {{ticket_tags}} USING (ticket_id)
    GROUP BY raw_tag, tag_name
    QUALIFY row_number() OVER (PARTITION BY raw_tag ORDER BY votes DESC, tag_name) = 1
)
SELECT
    raw_tag, count(DISTINCT ticket_id) AS tickets, min(analysed_at) AS first_seen_at,
    tag_name AS suggested_tag, coalesce(votes, 0) AS supporting_tickets
FROM unlisted LEFT JOIN best USING (raw_tag)
GROUP BY ALL
