-- The hospitals after both feeds. The first mention of a hospital places it, and its last quality
-- row, if it has one, describes it.
WITH mentions AS (
    SELECT 0 AS source, * FROM hospitals
    UNION ALL BY NAME
    SELECT 1 AS source, * FROM ({{clean_weekly}})
    UNION ALL BY NAME
    SELECT 2 AS source, * FROM ({{clean_quality}})
), ordered AS (
    SELECT *, row_number() OVER (PARTITION BY hospital_pk ORDER BY row_id NULLS FIRST, source) AS n
    FROM mentions
), describing AS (
    FROM ordered WHERE n = 1 OR source = 2 QUALIFY n = max(n) OVER (PARTITION BY hospital_pk)
)
SELECT hospital_pk, d.state, d.hospital_name, d.address, d.city, d.zip,
    p.fips_code, p.longitude, p.latitude
FROM describing d JOIN ordered p USING (hospital_pk)
WHERE p.n = 1
