-- The first accepted row of each hospital and week that the store lacks.
SELECT row_id, hospital_pk, collection_week, COLUMNS('_avg$')
FROM (FROM ({{clean_weekly}}) ANTI JOIN logistics USING (hospital_pk, collection_week))
QUALIFY row_id = min(row_id) OVER (PARTITION BY hospital_pk, collection_week)
