-- Each state's occupancy in the 28 days up to every Friday.
WITH spread AS (
    SELECT week + unnest(range(28))::INTEGER AS window_end, state, adult_beds, adult_used
    FROM ({{weekly_figures}}) LEFT JOIN hospitals USING (hospital_pk)
    WHERE adult_beds IS NOT NULL AND adult_used IS NOT NULL
)
SELECT window_end, state, count(*) AS num_records, sum(adult_beds)::DOUBLE AS adult_beds,
    sum(adult_used)::DOUBLE AS adult_used,
    sum(adult_used) / nullif(sum(adult_beds), 0) AS adult_usage
FROM spread
WHERE dayname(window_end) = 'Friday'
GROUP BY window_end, state
