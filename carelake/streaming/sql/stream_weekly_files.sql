-- Every weekly record after the weekly feed, with its hospital's name.
SELECT l.*, hospital_name
FROM ({{loaded_logistics}}) l LEFT JOIN ({{hospitals_after_weekly}}) USING (hospital_pk)
