-- Each county's peak and latest COVID total.
WITH totals AS (
    SELECT fips_code, week, sum(covid_beds) AS beds, count(*) AS records
    FROM ({{weekly_figures}}) JOIN hospitals USING (hospital_pk)
    WHERE covid_beds IS NOT NULL
    GROUP BY fips_code, week
), peak AS (
    FROM totals QUALIFY row_number() OVER (PARTITION BY fips_code ORDER BY beds DESC, week) = 1
), latest AS (
    FROM totals QUALIFY week = max(week) OVER (PARTITION BY fips_code)
)
SELECT fips_code, peak.week AS peak_week, peak.beds::DOUBLE AS peak_beds,
    peak.records AS peak_hospitals, latest.week AS latest_week, latest.beds::DOUBLE AS latest_beds,
    latest.beds / nullif(peak.beds, 0) AS share_of_peak
FROM peak JOIN latest USING (fips_code)
