-- Hospitals that accepted rows refer to but the store lacks.
SELECT feed, hospital_pk, count(*) AS num_rows, min(day) AS first_date, max(day) AS last_date
FROM (
    SELECT 'weekly' AS feed, hospital_pk, collection_week AS day FROM ({{clean_weekly}})
    UNION ALL
    SELECT 'quality', hospital_pk, last_updated FROM ({{clean_quality}})
)
WHERE hospital_pk NOT IN (SELECT hospital_pk FROM hospitals)
GROUP BY feed, hospital_pk
