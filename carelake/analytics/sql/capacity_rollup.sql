-- Weekly totals by county, by state and for the nation.
WITH records AS (
    SELECT f.*, state, fips_code FROM ({{weekly_figures}}) f LEFT JOIN hospitals USING (hospital_pk)
), levels AS (
    SELECT 'county' AS area_level, * FROM records
    UNION ALL
    SELECT 'state', * REPLACE (NULL AS fips_code) FROM records
    UNION ALL
    SELECT 'nation', * REPLACE (NULL AS state, NULL AS fips_code) FROM records
)
SELECT week AS collection_week, area_level, state, fips_code, count(*) AS num_hospitals,
    sum(COLUMNS('^(adult|icu|covid)_'))::DOUBLE
FROM levels
GROUP BY week, area_level, state, fips_code
