SELECT row_no, ticket_id, business_id, business_type, raw_discovery_tags, category, tag_names AS subcategory
FROM {{report_text}} JOIN {{answers}} USING (ticket_id)
WHERE stage = 'tag' AND raw_discovery_tags != '' AND ticket_id NOT IN (SELECT ticket_id FROM {{report_csv_import}})
