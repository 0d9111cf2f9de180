-- Each hospital's descriptions as dated versions.
WITH releases AS (
    SELECT *, [state, hospital_name, address, city, zip] AS description
    FROM ({{clean_quality}})
    QUALIFY row_id = max(row_id) OVER (PARTITION BY hospital_pk, last_updated)
), starts AS (
    FROM releases
    QUALIFY description
        IS DISTINCT FROM lag(description) OVER (PARTITION BY hospital_pk ORDER BY last_updated)
)
SELECT hospital_pk, (row_number() OVER by_date)::INTEGER AS version_no,
    state, hospital_name, address, city, zip,
    last_updated AS valid_from, lead(last_updated) OVER by_date AS valid_to
FROM starts
WINDOW by_date AS (PARTITION BY hospital_pk ORDER BY last_updated)
