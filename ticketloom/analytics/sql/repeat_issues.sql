WITH reports AS (
    SELECT DISTINCT business_id, component, ticket_id, epoch_us(created_at) AS micros
    FROM {{technical_issues}} JOIN support_tickets ON id = ticket_id
    WHERE business_id IS NOT NULL AND component != ''
)
SELECT
    business_id, component, ticket_id,
    (row_number() OVER in_order)::INTEGER AS occurrence_no,
    lag(ticket_id) OVER in_order AS previous_ticket_id,
    (micros - lag(micros) OVER in_order) // 1000000 AS gap_seconds,
    coalesce(gap_seconds <= 2592000, false) AS is_repeat
FROM reports
WINDOW in_order AS (PARTITION BY business_id, component ORDER BY micros, ticket_id)
