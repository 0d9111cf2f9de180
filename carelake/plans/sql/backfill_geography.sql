-- The hospitals with missing counties and coordinates filled from their weekly rows.
WITH found AS (
    SELECT hospital_pk,
        first(fips_code ORDER BY row_id) FILTER (fips_code IS NOT NULL) AS county,
        first([longitude, latitude] ORDER BY row_id) FILTER (longitude IS NOT NULL) AS point
    FROM ({{clean_weekly}})
    GROUP BY hospital_pk
), flagged AS (
    SELECT *, fips_code IS NULL AND county IS NOT NULL AS fips_filled,
        (longitude IS NULL OR latitude IS NULL) AND point IS NOT NULL AS point_filled
    FROM hospitals LEFT JOIN found USING (hospital_pk)
)
SELECT * EXCLUDE (county, point) REPLACE (
    coalesce(fips_code, county) AS fips_code,
    if(point_filled, point[1], longitude) AS longitude,
    if(point_filled, point[2], latitude) AS latitude)
FROM flagged
