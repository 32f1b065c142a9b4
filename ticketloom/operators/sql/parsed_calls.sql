WITH padded AS (
    SELECT DISTINCT *, trim(reply, {{white_space}}) AS bare FROM model_calls
), unwrapped AS (
    SELECT *, replace(trim(
        if(starts_with(bare, '```'), array_to_string(string_split(bare, chr(10))[2:-2], chr(10)), bare), {{white_space}}
    ), '\''', '''') AS text
    FROM padded
), documents AS (
    SELECT *, CASE WHEN http_status = 200 AND json_valid(text) THEN text::JSON END AS doc FROM unwrapped
)
SELECT
    call_id, stage, ticket_id, provider, http_status,
    row_number() OVER (PARTITION BY stage, ticket_id ORDER BY call_id) AS call_no,
    coalesce(json_type(doc) = 'OBJECT', false) AS readable,
    doc ->> 'summary' AS summary,
    json_extract_string(doc, '$.raw_discovery_tags[*]') AS raw_tags,
    json_extract(doc, '$.technical_issues[*]') AS issues,
    coalesce(
        json_type(doc, 'summary') = 'VARCHAR'
        AND NOT starts_with(doc ->> 'summary', 'Error:')
        AND coalesce(json_type(doc, 'raw_discovery_tags'), 'NULL') IN ('NULL', 'ARRAY')
        AND list_has_all(['NULL', 'VARCHAR'], json_type(doc, '$.raw_discovery_tags[*]'))
        AND json_type(doc, 'technical_issues') IN ('NULL', 'ARRAY')
        AND list_has_all(['NULL', 'OBJECT'], json_type(doc, '$.technical_issues[*]')),
        false
    ) AS complete,
    if(json_type(doc, 'tag_names') = 'VARCHAR', doc ->> 'tag_names', '') AS tag_names
FROM documents
