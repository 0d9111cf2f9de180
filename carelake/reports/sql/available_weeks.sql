-- The loaded weeks, with the default marked.
SELECT DISTINCT collection_week AS week, collection_week = ({{newest_week}}) AS is_default
FROM logistics
ORDER BY week DESC
