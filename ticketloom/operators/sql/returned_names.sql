SELECT DISTINCT ticket_id, trim(piece, {{white_space}}) AS tag_name
FROM (SELECT ticket_id, unnest(string_split(tag_names, ',')) AS piece FROM {{answers}} WHERE stage = 'tag')
WHERE tag_name != ''
