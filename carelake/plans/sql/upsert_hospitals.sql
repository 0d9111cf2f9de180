-- All hospitals after the quality feed, with the action taken.
WITH latest AS (
    FROM ({{clean_quality}}) QUALIFY row_id = max(row_id) OVER (PARTITION BY hospital_pk)
)
SELECT hospital_pk, q.state, q.hospital_name, q.address, q.city, q.zip,
    fips_code, longitude, latitude,
    CASE
        WHEN h.hospital_pk IS NULL THEN 'inserted'
        WHEN row_id IN (SELECT row_id FROM ({{detect_changed_hospitals}})) THEN 'updated'
        ELSE 'unchanged'
    END AS action
FROM latest q LEFT JOIN hospitals h USING (hospital_pk)
UNION ALL
SELECT *, 'unchanged' FROM hospitals WHERE hospital_pk NOT IN (SELECT hospital_pk FROM latest)
