WITH turns AS (
    SELECT
        c.*,
        author_id IS NOT DISTINCT FROM requester_id AS by_merchant,
        min(comment_id) FILTER (by_merchant) OVER (PARTITION BY ticket_id) AS question_id
    FROM (SELECT DISTINCT * FROM ticket_comments) c JOIN support_tickets ON id = ticket_id
    WHERE trim(body, {{white_space}}) != ''
)
SELECT
    id AS ticket_id,
    count(*) FILTER (by_merchant) AS merchant_turns,
    count(*) FILTER (NOT by_merchant) AS agent_turns,
    arg_min(turns.created_at, comment_id) FILTER (by_merchant) AS asked_at,
    arg_min(turns.created_at, comment_id) FILTER (NOT by_merchant AND comment_id > question_id) AS answered_at,
    floor((epoch_us(answered_at) - epoch_us(asked_at)) / 1e6)::BIGINT AS response_seconds,
    arg_max(if(by_merchant, 'Merchant', 'Agent'), comment_id) AS last_speaker
FROM support_tickets LEFT JOIN turns ON turns.ticket_id = id
GROUP BY id
