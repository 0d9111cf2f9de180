-- The hospitals after the weekly feed.
FROM hospitals UNION ALL SELECT * EXCLUDE row_id FROM ({{insert_hospitals_weekly}})
