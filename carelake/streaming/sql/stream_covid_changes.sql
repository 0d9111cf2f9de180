-- Changes of ten or more COVID beds within seven days.
WITH figures AS ({{weekly_figures}})
SELECT hospital_pk, a.week AS collection_week, a.covid_beds::DOUBLE AS covid_cases_this_week,
    b.covid_beds::DOUBLE AS covid_cases_last_week,
    (a.covid_beds - b.covid_beds)::DOUBLE AS change_in_cases
FROM figures a JOIN figures b USING (hospital_pk)
WHERE b.week = a.week - 7 AND b.covid_beds <> 0 AND abs(a.covid_beds - b.covid_beds) >= 10
