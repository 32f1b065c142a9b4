WITH records AS (
    SELECT ticket_id, list_sort(list_distinct(
        [nullif(trim(piece, {{white_space}}), '') FOR piece IN string_split(subcategory, ',')]
    )) AS tags
    FROM {{report_csv_import}}
)
SELECT
    ticket_id,
    count(*) AS record_count,
    count(DISTINCT tags) AS variants,
    count(DISTINCT tags) > 1 AS conflicting,
    list_sort(list_distinct(flatten(list(tags)))) AS all_tags,
    list_sort(list_reduce(list(tags), lambda agreed, other: list_intersect(agreed, other))) AS agreed_tags
FROM records
GROUP BY ticket_id
