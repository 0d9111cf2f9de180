-- The snapshots after the quality feed.
FROM quality UNION ALL SELECT * EXCLUDE row_id FROM ({{append_quality}})
