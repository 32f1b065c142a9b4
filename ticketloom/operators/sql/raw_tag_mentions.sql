SELECT ticket_id, business_type, analysed_at, lower(trim(tag, {{white_space}})) AS raw_tag
FROM (SELECT *, unnest(raw_discovery_tags) AS tag FROM issue_rows)
WHERE raw_tag != ''
