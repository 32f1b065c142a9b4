SELECT *
FROM {{parsed_calls}}
WHERE readable AND call_no <= 5
QUALIFY call_no = min(call_no) OVER (PARTITION BY stage, ticket_id)
