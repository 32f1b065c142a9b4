WITH cases AS (
    SELECT summary, raw_discovery_tags, count(*) AS row_count
    FROM {{report_text}}
    WHERE raw_discovery_tags != ''
    GROUP BY ALL
), prompts AS (
    SELECT *, 'Summary: ' || summary || ' | Tags: ' || raw_discovery_tags || ' | Types: ' || (
        SELECT coalesce(to_json(list(struct_pack(tag_name, definition, raw_tags) ORDER BY tag_name)), '[]')::VARCHAR
        FROM issue_taxonomy
    ) AS prompt
    FROM cases
)
SELECT * EXCLUDE (prompt), length(prompt)::INTEGER AS prompt_length, sha256(prompt) AS prompt_sha256 FROM prompts
