SELECT
    row_number() OVER (ORDER BY list_position({{segment_names}}, business_type) NULLS LAST, report.ticket_id, row_no)
        AS export_no,
    format('=HYPERLINK("https://helpdesk.example/tickets/{0}", "{0}")', report.ticket_id) AS ticket_id,
    coalesce(format('=HYPERLINK("https://admin.example/businesses/{0}", "{0}")', report.business_id), '')
        AS business_id,
    * EXCLUDE (row_no, ticket_id, business_id)
FROM {{report_text}} report
