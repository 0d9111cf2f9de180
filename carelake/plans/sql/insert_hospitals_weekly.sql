-- The first accepted weekly row of each hospital that the store lacks.
SELECT row_id, hospital_pk, state, hospital_name, address, city, zip, fips_code, longitude, latitude
FROM (FROM ({{clean_weekly}}) ANTI JOIN hospitals USING (hospital_pk))
QUALIFY row_id = min(row_id) OVER (PARTITION BY hospital_pk)
