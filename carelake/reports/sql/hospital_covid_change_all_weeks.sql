-- Each week's ten largest changes by hospital name and city.
WITH named AS (
    SELECT week, hospital_name, city, sum(covid_beds) AS beds
    FROM ({{weekly_figures}}) JOIN hospitals USING (hospital_pk)
    GROUP BY ALL
)
SELECT a.week,
    row_number() OVER (
        PARTITION BY a.week ORDER BY abs(a.beds - b.beds) DESC, hospital_name, a.beds, b.beds
    ) AS row_no,
    hospital_name, a.beds::DOUBLE AS covid_cases_this_week, b.beds::DOUBLE AS covid_cases_last_week,
    abs(a.beds - b.beds)::DOUBLE AS difference_in_cases
FROM named a JOIN named b USING (hospital_name, city)
WHERE b.week = a.week - 7 AND a.beds IS NOT NULL AND b.beds <> 0
QUALIFY row_no <= 10
