-- The week that the dashboard shows by default.
SELECT max(collection_week) FROM logistics
