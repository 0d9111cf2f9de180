-- Each week's ten largest rises among all pairs of county totals with the same prefix.
WITH counties AS (
    SELECT week, left(fips_code::VARCHAR, 2) AS prefix, sum(covid_beds) AS beds
    FROM ({{weekly_figures}}) JOIN hospitals USING (hospital_pk)
    GROUP BY week, state, fips_code
)
SELECT a.week,
    row_number() OVER (PARTITION BY a.week ORDER BY a.beds - b.beds DESC, prefix, a.beds) AS row_no,
    prefix AS state, a.beds::DOUBLE AS covid_cases_this_week,
    b.beds::DOUBLE AS covid_cases_last_week, (a.beds - b.beds)::DOUBLE AS increase_in_covid_cases
FROM counties a JOIN counties b USING (prefix)
WHERE b.week = a.week - 7 AND a.beds IS NOT NULL AND b.beds <> 0
QUALIFY row_no <= 10
