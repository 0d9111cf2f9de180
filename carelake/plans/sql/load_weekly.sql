-- Every weekly record, with its hospital, after the weekly files.
WITH weekly_feed AS (SELECT * EXCLUDE release_date FROM ({{csv_arrivals}}) WHERE feed = 'weekly')
SELECT * FROM ({{loaded_logistics}}) LEFT JOIN ({{hospitals_after_weekly}}) USING (hospital_pk)
