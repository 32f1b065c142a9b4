WITH RECURSIVE traced AS (
    SELECT id, id AS root_id, 0 AS hops, solved_at
    FROM support_tickets
    WHERE (followup_of < id AND followup_of IN (SELECT id FROM support_tickets)) IS NOT TRUE
    UNION ALL
    SELECT child.id, root_id, hops + 1, child.solved_at
    FROM traced JOIN support_tickets child ON child.followup_of = traced.id AND child.id > traced.id
)
SELECT
    id AS ticket_id, root_id, hops,
    count(*) OVER (PARTITION BY root_id) AS chain_size,
    count(*) FILTER (solved_at IS NULL) OVER (PARTITION BY root_id) AS chain_unsolved
FROM traced
