-- The usable CSV rows of both feeds, numbered in their order of arrival.
SELECT row_number() OVER (ORDER BY file_name, feed DESC, line_no) AS row_id,
    0 AS load_id, NULL::DATE AS received_on, * EXCLUDE line_no
FROM (
    SELECT 'weekly' AS feed, * FROM ({{scan_weekly_csv}})
    UNION ALL BY NAME
    SELECT 'quality' AS feed, * FROM ({{scan_quality_csv}})
)
