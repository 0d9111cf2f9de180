-- Every hospital after the quality feed, with its snapshots.
SELECT * EXCLUDE latest_rating FROM ({{stream_quality_releases}})
