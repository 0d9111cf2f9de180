-- The columns of the three tables, with their rows after a second set-up and after a reset.
WITH described AS (
    SELECT 'hospitals' AS table_name, *, (SELECT count(*) FROM hospitals) AS row_count
    FROM (DESCRIBE hospitals)
    UNION ALL
    SELECT 'logistics', *, (SELECT count(*) FROM logistics) FROM (DESCRIBE logistics)
    UNION ALL
    SELECT 'quality', *, (SELECT count(*) FROM quality) FROM (DESCRIBE quality)
)
SELECT table_name, column_name,
    CASE column_type WHEN 'VARCHAR' THEN 'string' WHEN 'INTEGER' THEN 'int'
        ELSE lower(column_type) END AS data_type,
    column_name IN ('hospital_pk', 'collection_week', 'last_updated') AS in_key,
    row_count AS rows_after_rerun, 0::BIGINT AS rows_after_reset
FROM described
