-- What each CSV file does when all are loaded in order of arrival.
WITH arrivals AS MATERIALIZED ({{csv_arrivals}}),
weekly_feed AS (SELECT * EXCLUDE release_date FROM arrivals WHERE feed = 'weekly'),
quality_feed AS (FROM arrivals WHERE feed = 'quality'),
accepted AS (
    SELECT a.feed, a.file_name, c.*
    FROM (FROM ({{clean_weekly}}) UNION ALL BY NAME FROM ({{clean_quality}})) c
    JOIN arrivals a USING (row_id)
), inserting AS (
    SELECT row_id FROM ({{append_logistics}}) UNION ALL SELECT row_id FROM ({{append_quality}})
), founding AS (
    SELECT min(row_id) FROM accepted ANTI JOIN hospitals USING (hospital_pk) GROUP BY hospital_pk
), descriptions AS (
    SELECT row_id, hospital_pk, [state, hospital_name, address, city, zip] AS described
    FROM (
        SELECT 0 AS row_id, * FROM hospitals
        UNION ALL BY NAME
        SELECT * FROM accepted WHERE feed = 'quality' OR row_id IN (FROM founding)
        QUALIFY row_id = max(row_id) OVER (PARTITION BY feed, file_name, hospital_pk)
    )
), updating AS (
    SELECT row_id FROM descriptions
    WINDOW earlier AS (PARTITION BY hospital_pk ORDER BY row_id)
    QUALIFY row_number() OVER earlier > 1 AND described IS DISTINCT FROM lag(described) OVER earlier
), counts AS (
    SELECT feed, file_name,
        count(*) FILTER (row_id NOT IN (SELECT row_id FROM accepted)) AS rejected,
        count(*) FILTER (row_id IN (SELECT row_id FROM accepted)) AS passed,
        count(*) FILTER (row_id IN (FROM inserting)) AS inserted,
        count(*) FILTER (row_id IN (FROM founding)) AS founded,
        count(*) FILTER (row_id IN (FROM updating)) AS updated
    FROM arrivals
    GROUP BY feed, file_name
)
SELECT feed, file_name, status,
    if(status = 'ok', data_lines, 0) AS rows_read,
    if(status = 'ok', malformed_lines, 0) AS rows_malformed,
    coalesce(rejected, 0) AS rows_rejected,
    coalesce(passed - inserted, 0) AS rows_skipped,
    coalesce(inserted, 0) AS rows_inserted,
    coalesce(founded, 0) AS hospitals_inserted,
    coalesce(updated, 0) AS hospitals_updated
FROM ({{audit_csv_files}}) LEFT JOIN counts USING (feed, file_name)
