WITH records AS (
    SELECT record_no, [
        if(starts_with(field, '"'), replace(field[2:-2], '""', '"'), field)
        FOR field IN regexp_extract_all(',' || raw_record, ',("(?:[^"]|"")*"|[^",\r\n]*)', 1)
    ] AS f
    FROM report_records
    WHERE regexp_full_match(',' || raw_record, '(,("([^"]|"")*"|[^",\r\n]*)){15}(\r?\n)?')
), labelled AS (
    SELECT *, [if(regexp_full_match(text, '[0-9]{1,18}'), try_cast(text AS BIGINT), NULL) FOR text IN [
        if(f[1] ^@ '=HYPERLINK', split_part(f[1], '"', 4),
            regexp_replace(f[1], '^https://helpdesk\.example/tickets/', '')),
        if(f[2] ^@ '=HYPERLINK', split_part(f[2], '"', 4),
            regexp_replace(f[2], '^https://admin\.example/businesses/', '')),
        f[4]
    ]] AS numbers
    FROM records
)
SELECT
    record_no, numbers[1] AS ticket_id, numbers[2] AS business_id, f[3] AS business_type,
    numbers[3] AS business_order_count, f[5] AS summary, f[6] AS raw_discovery_tags, f[7] AS category,
    f[8] AS subcategory, f[9] AS user_intent_failed, f[10] AS error_code, f[11] AS system_message,
    f[12] AS affected_component, f[13] AS description, f[14] AS resolution, f[15] AS root_cause_hypothesis
FROM labelled
WHERE numbers[1] IS NOT NULL
