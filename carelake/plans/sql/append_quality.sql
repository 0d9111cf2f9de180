-- The first accepted row of each hospital and release that the store lacks.
SELECT row_id, hospital_pk, last_updated, hospital_overall_rating, hospital_ownership,
    emergency_services
FROM (FROM ({{clean_quality}}) ANTI JOIN quality USING (hospital_pk, last_updated))
QUALIFY row_id = min(row_id) OVER (PARTITION BY hospital_pk, last_updated)
