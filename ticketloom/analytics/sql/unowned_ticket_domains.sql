WITH owners AS (
    SELECT lower(trim(address, {{white_space}})) AS email, split_part(email, '@', 2) AS domain, business_id
    FROM (SELECT *, unnest(role_emails || [main_email]) AS address FROM {{business_directory}})
    QUALIFY row_number() OVER (PARTITION BY email ORDER BY list_position({{segment_names}}, type), business_id) = 1
), strangers AS (
    SELECT id, lower(trim(requester_email, {{white_space}})) AS requester, split_part(requester, '@', 2) AS domain
    FROM support_tickets
    WHERE id NOT IN (SELECT ticket_id FROM {{segment_ticket_files}})
)
SELECT
    domain,
    count(DISTINCT id) AS tickets,
    count(DISTINCT requester) AS requesters,
    count(DISTINCT business_id) AS businesses,
    if(businesses = 1, min(business_id), NULL) AS likely_business_id
FROM strangers LEFT JOIN owners USING (domain)
WHERE domain != ''
GROUP BY domain
