-- The rows of both feeds that a load must not accept.
SELECT 'weekly' AS feed, row_id, raw.load_id, raw.hospital_pk AS raw_key, reject_reason
FROM ({{weekly_outcomes}}) JOIN weekly_feed raw USING (row_id)
WHERE reject_reason IS NOT NULL
UNION ALL
SELECT 'quality', row_id, raw.load_id, raw.facility_id, reject_reason
FROM ({{quality_outcomes}}) JOIN quality_feed raw USING (row_id)
WHERE reject_reason IS NOT NULL
