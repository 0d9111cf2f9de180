-- Raw fields that do not fit their stored column.
WITH given AS (
    SELECT 'weekly' AS feed, row_id, column_name, raw_value
    FROM (UNPIVOT ({{weekly_fields}}) ON COLUMNS('_avg$'), fips_code, collection_week, state, zip
        INTO NAME column_name VALUE raw_value)
    UNION ALL
    SELECT 'quality', row_id, column_name, raw_value
    FROM (UNPIVOT ({{quality_fields}}) ON state, zip_code INTO NAME column_name VALUE raw_value)
), readable AS (
    UNPIVOT (SELECT row_id, COLUMNS('_avg$|^fips_code$|_week$')::VARCHAR FROM ({{weekly_typed}}))
    ON COLUMNS(* EXCLUDE row_id) INTO NAME column_name VALUE parsed
)
SELECT feed, row_id, column_name, raw_value,
    CASE
        WHEN column_name = 'state' THEN if(length(raw_value) > 2, 'too_wide', NULL)
        WHEN column_name IN ('zip', 'zip_code') THEN if(length(raw_value) > 5, 'too_wide', NULL)
        WHEN parsed IS NULL THEN if(column_name = 'collection_week', 'not_date', 'not_number')
    END AS problem
FROM given LEFT JOIN readable USING (row_id, column_name)
WHERE problem IS NOT NULL
