-- Every snapshot, with its hospital, after the quality files.
WITH quality_feed AS (FROM ({{csv_arrivals}}) WHERE feed = 'quality')
SELECT * EXCLUDE action
FROM ({{loaded_quality}}) LEFT JOIN ({{upsert_hospitals}}) USING (hospital_pk)
