-- The ten states whose total rose most in the selected week.
WITH states AS (
    SELECT week, state, sum(covid_beds) AS beds
    FROM ({{weekly_figures}}) JOIN hospitals USING (hospital_pk)
    GROUP BY ALL
)
SELECT row_number() OVER (ORDER BY a.beds - b.beds DESC, state) AS row_no, state,
    a.beds::DOUBLE AS covid_cases_this_week, b.beds::DOUBLE AS covid_cases_last_week,
    (a.beds - b.beds)::DOUBLE AS increase_in_covid_cases
FROM states a JOIN states b USING (state)
WHERE a.week = ({{selected_week}}) AND b.week = a.week - 7 AND a.beds IS NOT NULL AND b.beds <> 0
QUALIFY row_no <= 10
