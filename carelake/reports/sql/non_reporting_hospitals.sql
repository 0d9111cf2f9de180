-- Named hospitals without a record in the week before the selected one.
SELECT row_number() OVER (ORDER BY hospital_name, list_max(weeks)) AS row_no, hospital_name,
    list_max(weeks) AS last_reported_date
FROM (SELECT hospital_pk, list(collection_week) AS weeks FROM logistics GROUP BY hospital_pk)
JOIN hospitals USING (hospital_pk)
WHERE hospital_name IS NOT NULL AND NOT list_contains(weeks, ({{selected_week}}) - 7)
