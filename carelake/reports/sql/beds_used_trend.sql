-- Beds in use per week, up to the selected one.
SELECT week, (adults + children)::DOUBLE AS total_beds_usage, covid::DOUBLE AS covid_beds_usage,
    (adults + children - covid)::DOUBLE AS non_covid_beds_usage
FROM (
    SELECT week, sum(adult_used) AS adults, sum(pediatric_used) AS children,
        sum(covid_beds) AS covid
    FROM ({{weekly_figures}})
    GROUP BY week
)
WHERE week <= ({{selected_week}})
ORDER BY week
