WITH pending AS (
    SELECT business_type, length(prompt) - length('Answer as {"summary": "..."}. Conversation: ') AS size
    FROM {{extraction_prompts}} JOIN {{listings}} USING (ticket_id)
    WHERE ticket_id NOT IN (SELECT ticket_id FROM issue_rows)
)
SELECT
    business_type,
    count(*) AS requests,
    count(*) FILTER (size = 0) AS empty_transcripts,
    sum(size)::BIGINT AS characters,
    max(size) AS longest_transcript,
    count(*) / 8 AS pause_seconds
FROM pending
GROUP BY ALL
