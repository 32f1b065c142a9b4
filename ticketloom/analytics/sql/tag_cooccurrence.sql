WITH tags AS (SELECT *, count(*) OVER (PARTITION BY tag_name) AS uses FROM {{ticket_tags}})
SELECT
    a.tag_name AS tag_a, b.tag_name AS tag_b, count(*) AS tickets, a.uses AS tickets_a, b.uses AS tickets_b,
    count(*) * (SELECT count(DISTINCT ticket_id) FROM tags) / (a.uses * b.uses) AS lift
FROM tags a JOIN tags b ON a.ticket_id = b.ticket_id AND a.tag_name < b.tag_name
GROUP BY a.tag_name, b.tag_name, a.uses, b.uses
