WITH issues AS {{technical_issues}}, merchants AS (
    SELECT
        business_id, last(business_type ORDER BY analysed_at, row_no) AS business_type,
        count(DISTINCT ticket_id) AS tickets
    FROM issue_rows
    WHERE business_id IS NOT NULL
    GROUP BY business_id
), histories AS (
    SELECT
        business_id, count(DISTINCT ticket_id) AS with_issue,
        count(DISTINCT ticket_id) FILTER (unresolved) AS still_open, max(analysed_at) AS last_issue_at
    FROM issues
    GROUP BY ALL
), components AS (
    SELECT business_id, component AS top_component
    FROM issues
    WHERE component != ''
    GROUP BY business_id, component
    QUALIFY row_number() OVER (PARTITION BY business_id ORDER BY count(DISTINCT ticket_id) DESC, component) = 1
)
SELECT
    merchants.*, coalesce(with_issue, 0) AS issue_tickets, coalesce(still_open, 0) AS unresolved_tickets,
    top_component, last_issue_at, coalesce(order_count, 0) AS paid_orders
FROM merchants
LEFT JOIN histories USING (business_id)
LEFT JOIN components USING (business_id)
LEFT JOIN {{recent_volume}} USING (business_id)
