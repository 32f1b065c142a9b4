SELECT
    *,
    lower(trim(category, {{white_space}})) AS folded_category,
    coalesce(lower(trim(affected_component, {{white_space}})), '') AS component,
    coalesce(lower(trim(error_code, {{white_space}})), '') AS folded_code,
    coalesce(trim(resolution, {{white_space}}), '') = '' AS unresolved
FROM issue_rows
WHERE folded_category != ''
