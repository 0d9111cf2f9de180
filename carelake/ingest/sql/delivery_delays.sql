-- Days from a week to the first accepted row of a report that is not stored, by state and month.
WITH reports AS (
    SELECT hospital_pk, collection_week, min(received_on - collection_week) AS days
    FROM ({{weekly_outcomes}}) ANTI JOIN logistics USING (hospital_pk, collection_week)
    WHERE reject_reason IS NULL
    GROUP BY ALL
)
SELECT state, date_trunc('month', collection_week)::DATE AS month_start, count(*) AS num_reports,
    count(*) FILTER (days > 7) AS num_late, avg(days) AS mean_days,
    max(days)::INTEGER AS longest_days
FROM reports LEFT JOIN hospitals USING (hospital_pk)
GROUP BY ALL
