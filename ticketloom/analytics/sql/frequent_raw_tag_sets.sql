WITH RECURSIVE members AS (SELECT DISTINCT ticket_id, raw_tag FROM {{raw_tag_mentions}}), combinations AS (
    SELECT ticket_id, [raw_tag] AS raw_tags FROM members
    UNION ALL
    SELECT ticket_id, list_append(raw_tags, raw_tag)
    FROM combinations JOIN members USING (ticket_id)
    WHERE len(raw_tags) < 4 AND raw_tag > raw_tags[-1]
)
SELECT
    raw_tags, len(raw_tags)::INTEGER AS set_size, count(*) AS tickets,
    count(*) / (SELECT count(DISTINCT ticket_id) FROM members) AS support
FROM combinations
GROUP BY raw_tags
HAVING count(*) >= 2 AND 2000 * count(*) >= (SELECT count(DISTINCT ticket_id) FROM members)
