WITH reporters AS (
    SELECT component, business_id, verification_first_success_at AS verified_at, min(created_at) AS reported_at
    FROM {{technical_issues}} JOIN support_tickets ON id = ticket_id JOIN dim_businesses ON entity_id = business_id
    WHERE folded_category = 'kyc & verification' AND component != ''
    GROUP BY ALL
)
SELECT
    component,
    count(*) AS businesses,
    count(*) FILTER (verified_at IS NULL) AS never_verified,
    count(*) FILTER (verified_at <= reported_at) AS verified_before,
    count(*) FILTER (verified_at > reported_at) AS verified_after,
    avg(epoch_us(verified_at) - epoch_us(reported_at)) FILTER (verified_at > reported_at) / 86400e6
        AS mean_days_to_verify
FROM reporters
GROUP BY ALL
