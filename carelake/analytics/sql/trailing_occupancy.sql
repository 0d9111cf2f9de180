-- Each record's four-week occupancy and COVID level, and its change in a week.
WITH figures AS ({{weekly_figures}})
SELECT hospital_pk, a.week AS collection_week, count(*) AS num_reports,
    sum(b.adult_used) FILTER (b.adult_beds IS NOT NULL)
        / nullif(sum(b.adult_beds) FILTER (b.adult_used IS NOT NULL), 0) AS adult_usage,
    avg(b.covid_beds) AS mean_covid_beds,
    (sum(a.covid_beds - b.covid_beds) FILTER (b.week = a.week - 7))::DOUBLE AS covid_change
FROM figures a JOIN figures b USING (hospital_pk)
WHERE a.week - b.week BETWEEN 0 AND 27
GROUP BY hospital_pk, a.week
