SELECT ticket_id, tag_name FROM {{returned_names}} JOIN issue_taxonomy USING (tag_name)
