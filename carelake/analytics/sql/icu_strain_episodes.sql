-- Chains of strained weeks, followed from each week that has no strained week before it.
WITH RECURSIVE strained AS (
    SELECT hospital_pk, week, icu_used / icu_beds AS usage
    FROM ({{weekly_figures}})
    WHERE icu_beds > 0 AND icu_used::DECIMAL(30, 6) * 10 >= icu_beds::DECIMAL(30, 6) * 9
), chains AS (
    SELECT a.*, a.week AS first_week
    FROM strained a ANTI JOIN strained b ON b.hospital_pk = a.hospital_pk AND b.week = a.week - 7
    UNION ALL
    SELECT s.*, c.first_week
    FROM chains c JOIN strained s ON s.hospital_pk = c.hospital_pk AND s.week = c.week + 7
)
SELECT hospital_pk, first_week, max(week) AS last_week, count(*) AS num_weeks,
    max(usage) AS peak_usage
FROM chains
GROUP BY hospital_pk, first_week
