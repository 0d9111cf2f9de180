-- Records and bed totals of every week, with null counted as 0.
SELECT week, count(*) AS num_records,
    coalesce(sum(adult_beds), 0)::DOUBLE AS total_adult_beds,
    coalesce(sum(adult_used), 0)::DOUBLE AS adult_beds_used,
    coalesce(sum(pediatric_beds), 0)::DOUBLE AS total_pediatric_beds,
    coalesce(sum(pediatric_used), 0)::DOUBLE AS pediatric_beds_used,
    coalesce(sum(covid_beds), 0)::DOUBLE AS beds_used_by_covid_patients
FROM ({{weekly_figures}})
GROUP BY week
