SELECT DISTINCT business_id, ticket_id, component, vip_rank, main_email
FROM {{technical_issues}} JOIN {{vip_ranking}} USING (business_id)
WHERE unresolved
