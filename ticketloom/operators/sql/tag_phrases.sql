SELECT tag_name, lower(trim(listed, {{white_space}})) AS phrase, count(*) AS times_listed
FROM (SELECT tag_name, unnest(raw_tags) AS listed FROM issue_taxonomy)
WHERE phrase != ''
GROUP BY ALL
