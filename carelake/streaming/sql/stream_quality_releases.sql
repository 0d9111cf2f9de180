-- Every hospital after the quality feed, with its newest snapshot.
SELECT h.* EXCLUDE action, count(last_updated) AS num_snapshots,
    max(last_updated) AS latest_release,
    first(hospital_overall_rating ORDER BY last_updated DESC) AS latest_rating
FROM ({{upsert_hospitals}}) h LEFT JOIN ({{loaded_quality}}) USING (hospital_pk)
GROUP BY ALL
