WITH numbered AS (
    SELECT *, unnest(if(len(issues) = 0, [0], range(1, len(issues) + 1))) AS issue_no
    FROM {{answers}}
    WHERE stage = 'extract' AND complete
)
SELECT
    ticket_id,
    issue_no::INTEGER AS issue_no,
    summary,
    coalesce(array_to_string(raw_tags, ','), '') AS raw_discovery_tags,
    coalesce(issues[issue_no] ->> 'category', '') AS category,
    coalesce(issues[issue_no] ->> 'subcategory', '') AS subcategory,
    coalesce(issues[issue_no] ->> 'user_intent_failed', '') AS user_intent_failed,
    coalesce(issues[issue_no] ->> 'error_code', '') AS error_code,
    coalesce(issues[issue_no] ->> 'system_message', '') AS system_message,
    coalesce(issues[issue_no] ->> 'affected_component', '') AS affected_component,
    coalesce(issues[issue_no] ->> 'description', '') AS description,
    coalesce(issues[issue_no] ->> 'resolution', '') AS resolution,
    coalesce(issues[issue_no] ->> 'root_cause_hypothesis', '') AS root_cause_hypothesis
FROM numbered
