WITH sightings AS (
    SELECT
        *,
        nullif(trim(system_message, {{white_space}}), '') AS message,
        row_number() OVER (PARTITION BY folded_category, component, folded_code, ticket_id ORDER BY analysed_at DESC)
            AS age
    FROM {{technical_issues}}
    WHERE unresolved
)
SELECT
    folded_category AS category,
    component,
    folded_code AS error_code,
    count(DISTINCT ticket_id) AS tickets,
    count(DISTINCT business_id) FILTER (business_type = 'vip') AS vip_businesses,
    min(analysed_at) AS first_seen_at,
    max(analysed_at) AS last_seen_at,
    list_sort(list_distinct(list(message))) AS system_messages,
    (list(ticket_id ORDER BY analysed_at DESC, ticket_id DESC) FILTER (age = 1))[:5] AS latest_tickets
FROM sightings
GROUP BY folded_category, component, folded_code
