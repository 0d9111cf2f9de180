-- Hospital weeks that were sent but that the store still lacks after the whole feed.
SELECT hospital_pk, collection_week, count(*) AS num_attempts, max(received_on) AS last_received,
    last(reject_reason ORDER BY row_id) AS last_reason
FROM ({{weekly_outcomes}}) ANTI JOIN ({{loaded_logistics}}) USING (hospital_pk, collection_week)
WHERE length(hospital_pk) = 6 AND collection_week <= DATE '2023-06-30'
GROUP BY hospital_pk, collection_week
