-- Records per week, up to the selected one.
SELECT week, count(*) AS num_records
FROM ({{weekly_figures}})
WHERE week <= ({{selected_week}})
GROUP BY week
ORDER BY week DESC
