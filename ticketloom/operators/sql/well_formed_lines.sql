WITH documents AS (
    SELECT line_no, CASE WHEN json_valid(raw_line) THEN raw_line::JSON END AS doc FROM ticket_lines
), objects AS (
    SELECT *, json_extract(doc, '$.comments[*]') AS comments FROM documents WHERE json_type(doc) = 'OBJECT'
)
SELECT
    line_no,
    try_cast(doc ->> 'id' AS BIGINT) AS ticket_id,
    try_cast(doc ->> 'requester_id' AS BIGINT) AS requester_id,
    doc ->> 'requester_email' AS requester_email,
    doc ->> 'subject' AS subject,
    doc ->> 'status' AS status,
    try_cast(regexp_extract(doc ->> 'updated_at', '^\d{4}-\d\d-\d\dT\d\d:\d\d:\d\dZ$') AS TIMESTAMPTZ) AS updated_at,
    comments
FROM objects
WHERE coalesce(json_type(doc, 'comments'), 'NULL') IN ('NULL', 'ARRAY')
    AND len([1 FOR entry IN comments IF json_type(entry) NOT IN ('NULL', 'OBJECT')]) = 0
    AND len([
        1 FOR number IN json_extract(doc, ['id', 'requester_id']) || json_extract(doc, '$.comments[*].author_id')
        IF json_type(number) != 'NULL'
            AND (json_type(number) NOT IN ('BIGINT', 'UBIGINT') OR try_cast(number AS BIGINT) IS NULL)
    ]) = 0
    AND len([
        1 FOR text IN json_extract(doc, ['requester_email', 'subject', 'status', 'created_at', 'updated_at'])
            || json_extract(doc, '$.comments[*].body') || json_extract(doc, '$.comments[*].created_at')
        IF json_type(text) NOT IN ('NULL', 'VARCHAR')
    ]) = 0
