WITH states AS (
    SELECT business_type, CASE
        WHEN ticket_id NOT IN (SELECT id FROM support_tickets) THEN 1
        WHEN ticket_id NOT IN (SELECT ticket_id FROM issue_rows) THEN 2
        WHEN ticket_id NOT IN (SELECT ticket_id FROM {{report_text}} WHERE raw_discovery_tags != '') THEN 3
        WHEN ticket_id NOT IN (SELECT ticket_id FROM {{report_csv_import}}) THEN 4
        ELSE 5
    END AS step
    FROM {{listings}}
)
SELECT
    business_type,
    count(step) AS listed,
    count(*) FILTER (step >= 2) AS in_input,
    count(*) FILTER (step >= 3) AS analysed,
    count(*) FILTER (step = 2) AS analysis_pending,
    count(*) FILTER (step >= 4) AS taggable,
    count(*) FILTER (step = 5) AS tagged,
    count(*) FILTER (step = 4) AS tagging_pending
FROM (SELECT unnest({{segment_names}}) AS business_type) LEFT JOIN states USING (business_type)
GROUP BY ALL
