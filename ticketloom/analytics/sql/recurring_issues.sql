WITH tagged AS (
    SELECT *, count(DISTINCT ticket_id) OVER (PARTITION BY tag_name, business_type, business_id) AS own_tickets
    FROM issue_rows JOIN {{ticket_tags}} USING (ticket_id)
    WHERE array_to_string(raw_discovery_tags, ',') != ''
)
SELECT
    tag_name,
    business_type,
    count(DISTINCT ticket_id) AS tickets,
    count(DISTINCT business_id) AS businesses,
    count(DISTINCT business_id) FILTER (own_tickets >= 2) AS repeat_businesses,
    max(analysed_at) AS last_seen_at
FROM tagged
GROUP BY ALL
