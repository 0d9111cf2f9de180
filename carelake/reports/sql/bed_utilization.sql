-- Bed totals of the four weeks ending at the selected one.
SELECT * EXCLUDE num_records
FROM ({{weekly_bed_totals}})
WHERE ({{selected_week}}) - week BETWEEN 0 AND 27
ORDER BY week DESC
