-- For every week and state, the hospitals expected by then and those that reported.
WITH known AS (
    SELECT hospital_pk, state, min(collection_week) AS since
    FROM logistics LEFT JOIN hospitals USING (hospital_pk)
    GROUP BY hospital_pk, state
)
SELECT w.week, state, count(*) AS num_expected, count(l.hospital_pk) AS num_reported,
    count(*) FILTER (since = w.week) AS num_first_time, count(l.hospital_pk) / count(*) AS coverage
FROM known k
JOIN (SELECT DISTINCT collection_week AS week FROM logistics) w ON w.week >= k.since
LEFT JOIN logistics l ON l.hospital_pk = k.hospital_pk AND l.collection_week = w.week
GROUP BY w.week, state
