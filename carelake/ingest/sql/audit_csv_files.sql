-- Header drift, line counts and status of every delivered file.
WITH records AS (
    SELECT 'weekly' AS feed, * FROM ({{weekly_records}})
    UNION ALL BY NAME
    SELECT 'quality' AS feed, * FROM ({{quality_records}})
), files AS (
    SELECT feed, file_name, release_date,
        list_filter(required, lambda name: NOT list_contains(header, name)) AS lacking,
        list_filter(header, lambda name: NOT list_contains(required, name)) AS extra,
        count(*) FILTER (NOT is_header) AS data_lines,
        count(*) FILTER (NOT is_header AND (fields IS NULL OR len(fields) > len(header)))
            AS malformed_lines
    FROM records
    GROUP BY feed, file_name, release_date, required, header
)
SELECT feed, file_name,
    coalesce(array_to_string(list_sort(lacking), '|'), '') AS missing_columns,
    coalesce(array_to_string(list_sort(list_distinct(extra)), '|'), '') AS extra_columns,
    data_lines, malformed_lines,
    CASE
        WHEN len(lacking) > 0 THEN 'missing_column'
        WHEN feed = 'quality' AND release_date IS NULL THEN 'bad_release_date'
        WHEN release_date > DATE '2023-06-30' THEN 'future_release_date'
        ELSE 'ok'
    END AS status
FROM files
