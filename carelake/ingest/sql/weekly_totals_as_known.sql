-- Each week's COVID total as it stood on every day on which rows for it arrived.
WITH accepted AS (
    SELECT c.*, received_on FROM ({{clean_weekly}}) c JOIN weekly_feed USING (row_id)
), counted AS (
    SELECT d.collection_week, d.received_on, a.inpatient_beds_used_covid_7_day_avg AS beds
    FROM (SELECT DISTINCT collection_week, received_on FROM accepted) d
    JOIN accepted a ON a.collection_week = d.collection_week AND a.received_on <= d.received_on
    QUALIFY 1 = row_number() OVER (
        PARTITION BY d.collection_week, d.received_on, a.hospital_pk
        ORDER BY a.received_on DESC, a.row_id DESC)
)
SELECT collection_week, received_on, (received_on - collection_week)::INTEGER AS days_after,
    count(*) AS num_hospitals, sum(coalesce(beds, 0))::DOUBLE AS covid_beds
FROM counted
GROUP BY collection_week, received_on
