-- Every quality row with the first reason to reject it.
SELECT *,
    CASE
        WHEN facility_id IS NULL OR length(facility_id) > 6 THEN 'bad_key'
        WHEN release_date > {{today}} THEN 'future_date'
        WHEN length(state) > 2 OR length(zip_code) > 5 THEN 'too_wide'
    END AS reject_reason
FROM ({{quality_fields}})
