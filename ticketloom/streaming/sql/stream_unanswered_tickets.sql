SELECT id AS ticket_id, requester_id, priority, due_at
FROM (SELECT *, created_at + INTERVAL 24 HOUR AS due_at FROM support_tickets) t
WHERE due_at < TIMESTAMPTZ '2025-07-01 00:00:00+00' AND NOT EXISTS (
    FROM ticket_comments c
    WHERE c.ticket_id = t.id
        AND trim(body, {{white_space}}) != ''
        AND author_id IS DISTINCT FROM requester_id
        AND c.created_at BETWEEN t.created_at AND due_at
)
