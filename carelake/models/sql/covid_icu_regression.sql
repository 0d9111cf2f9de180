-- A least-squares line per state.
SELECT state, count(*) AS num_records,
    if(count(DISTINCT covid_beds) > 1, regr_slope(covid_icu, covid_beds), NULL) AS slope,
    if(count(DISTINCT covid_beds) > 1, regr_intercept(covid_icu, covid_beds), NULL) AS intercept,
    if(count(DISTINCT covid_beds) > 1 AND count(DISTINCT covid_icu) > 1,
        corr(covid_icu, covid_beds) ** 2, NULL) AS r_squared
FROM ({{weekly_figures}}) LEFT JOIN hospitals USING (hospital_pk)
WHERE covid_beds IS NOT NULL AND covid_icu IS NOT NULL
GROUP BY state
