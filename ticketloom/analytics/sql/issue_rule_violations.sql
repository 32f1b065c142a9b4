WITH issues AS {{technical_issues}}, tags AS (SELECT row_no, unnest(raw_discovery_tags) AS tag FROM issue_rows),
violations (row_no, rule_name) AS (
    SELECT row_no, 'unknown_category' FROM issues WHERE NOT list_contains({{category_names}}, category)
    UNION SELECT row_no, 'missing_intent' FROM issues WHERE coalesce(trim(user_intent_failed, {{white_space}}), '') = ''
    UNION SELECT row_no, 'resolved_issue' FROM issues WHERE NOT unresolved
    UNION SELECT row_no, 'missing_summary' FROM issue_rows WHERE coalesce(trim(summary, {{white_space}}), '') = ''
    UNION SELECT row_no, 'long_summary' FROM issue_rows
        WHERE len(regexp_extract_all(trim(summary, {{white_space}}), '[.!?][' || {{white_space}} || ']')) >= 2
    UNION SELECT row_no, 'blank_tag' FROM tags WHERE coalesce(trim(tag, {{white_space}}), '') = ''
    UNION SELECT row_no, 'contact_in_tag' FROM tags WHERE contains(tag, '@')
    UNION SELECT row_no, 'date_in_tag' FROM tags WHERE regexp_matches(tag, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
    UNION SELECT row_no, 'identifier_in_tag' FROM tags WHERE regexp_matches(tag, '[0-9]{9}')
)
SELECT row_no, rule_name, ticket_id FROM violations JOIN issue_rows USING (row_no)
