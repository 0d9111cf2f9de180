-- Fact keys that are null or repeated in the raw feeds.
SELECT feed, hospital_pk, key_date, count(*) AS num_rows, min(row_id) AS first_row_id,
    if(hospital_pk IS NULL OR key_date IS NULL, 'null_key', 'repeated') AS problem
FROM (
    SELECT 'weekly' AS feed, hospital_pk, collection_week AS key_date, row_id
    FROM ({{weekly_typed}})
    UNION ALL
    SELECT 'quality', facility_id, release_date, row_id FROM ({{quality_fields}})
)
GROUP BY feed, hospital_pk, key_date
HAVING count(*) > 1 OR hospital_pk IS NULL OR key_date IS NULL
