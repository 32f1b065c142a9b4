SELECT * FROM {{listed_issues}} SEMI JOIN {{well_formed_lines}} USING (ticket_id)
