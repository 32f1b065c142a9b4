-- Ranks the sentences of a table `learnt`, which the enclosing statement provides.
WITH faults AS (
    SELECT DISTINCT ticket_id, component
    FROM {{technical_issues}} SEMI JOIN learnt USING (ticket_id)
    WHERE component != ''
), counted AS (
    SELECT component, remedy, count(*) AS tickets, noted_tickets, everywhere
    FROM (SELECT *, count(*) OVER (PARTITION BY component) AS noted_tickets FROM faults)
    JOIN (SELECT *, count(*) OVER (PARTITION BY remedy) AS everywhere FROM learnt WHERE remedy != '') USING (ticket_id)
    GROUP BY ALL
)
SELECT
    component,
    row_number() OVER (PARTITION BY component ORDER BY tickets DESC, remedy)::INTEGER AS remedy_no,
    remedy, tickets, noted_tickets
FROM counted
WHERE tickets >= 2 AND tickets * (SELECT count(DISTINCT ticket_id) FROM learnt) >= 2 * everywhere * noted_tickets
QUALIFY remedy_no <= 3
