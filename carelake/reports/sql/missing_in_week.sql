-- Named hospitals that reported before the selected week but not in it.
SELECT hospital_pk, hospital_name, max(collection_week) AS last_reported_date,
    (({{selected_week}}) - max(collection_week))::INTEGER AS days_silent
FROM hospitals JOIN logistics USING (hospital_pk)
WHERE hospital_name IS NOT NULL AND collection_week < ({{selected_week}})
    AND hospital_pk NOT IN (
        SELECT hospital_pk FROM logistics WHERE collection_week = ({{selected_week}}))
GROUP BY hospital_pk, hospital_name
