-- The accepted weekly rows, cleaned.
WITH accepted AS (
    SELECT *,
        list_transform(
            regexp_extract_all(
                replace(replace(geocoded_hospital_address, 'POINT (', ''), ')', ''),
                '[^\s\v\x{85}\pZ]+'),
            lambda piece: CASE WHEN regexp_full_match(piece, {{number_pattern}})
                THEN TRY_CAST(piece AS DOUBLE) END) AS point
    FROM ({{weekly_outcomes}})
    WHERE reject_reason IS NULL
)
SELECT row_id, hospital_pk, collection_week,
    CASE WHEN COLUMNS('_avg$') >= 0 THEN COLUMNS('_avg$') END,
    CASE WHEN regexp_full_match(state, '[a-zA-Z]{2}') THEN state END AS state,
    hospital_name, address, city, zip, fips_code,
    CASE WHEN isfinite(point[1]) AND isfinite(point[2]) THEN point[1] END AS longitude,
    CASE WHEN isfinite(point[1]) AND isfinite(point[2]) THEN point[2] END AS latitude
FROM accepted
