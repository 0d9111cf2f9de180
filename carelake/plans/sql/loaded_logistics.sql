-- The weekly records after the weekly feed.
FROM logistics UNION ALL SELECT * EXCLUDE row_id FROM ({{append_logistics}})
