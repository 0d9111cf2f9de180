-- Moves between the ratings of a hospital's neighbouring snapshots.
SELECT a.hospital_overall_rating AS from_rating, b.hospital_overall_rating AS to_rating,
    count(*) AS num_transitions, count(DISTINCT a.hospital_pk) AS num_hospitals,
    count(*) / sum(count(*)) OVER (PARTITION BY a.hospital_overall_rating) AS share
FROM quality a
ASOF JOIN quality b ON a.hospital_pk = b.hospital_pk AND a.last_updated < b.last_updated
GROUP BY a.hospital_overall_rating, b.hospital_overall_rating
