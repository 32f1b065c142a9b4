SELECT
    row_no, ticket_id, business_id, business_type, business_order_count,
    coalesce(summary, '') AS summary,
    coalesce(array_to_string(raw_discovery_tags, ','), '') AS raw_discovery_tags,
    coalesce(category, '') AS category,
    coalesce(subcategory, '') AS subcategory,
    coalesce(user_intent_failed, '') AS user_intent_failed,
    coalesce(error_code, '') AS error_code,
    coalesce(system_message, '') AS system_message,
    coalesce(affected_component, '') AS affected_component,
    coalesce(description, '') AS description,
    coalesce(resolution, '') AS resolution,
    coalesce(root_cause_hypothesis, '') AS root_cause_hypothesis
FROM issue_rows
