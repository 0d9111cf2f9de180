-- Daily counts of each outcome of both feeds.
SELECT feed, received_on, coalesce(reject_reason, 'accepted') AS outcome, count(*) AS num_rows,
    count(*) / sum(count(*)) OVER (PARTITION BY feed, received_on) AS share
FROM (
    SELECT 'weekly' AS feed, received_on, reject_reason FROM ({{weekly_outcomes}})
    UNION ALL
    SELECT 'quality', received_on, reject_reason FROM ({{quality_outcomes}})
)
GROUP BY feed, received_on, reject_reason
