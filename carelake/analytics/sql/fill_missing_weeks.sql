-- Every Friday between a hospital's known COVID values, interpolated where it has none.
WITH known AS (
    SELECT hospital_pk, week, covid_beds::DOUBLE AS beds
    FROM ({{weekly_figures}})
    WHERE covid_beds IS NOT NULL
), days AS (
    SELECT hospital_pk, unnest(generate_series(min(week), max(week), INTERVAL 1 DAY))::DATE AS week
    FROM known
    GROUP BY hospital_pk
)
SELECT d.hospital_pk, d.week,
    if(d.week = a.week, a.beds,
        a.beds + (b.beds - a.beds) * (d.week - a.week) / (b.week - a.week)) AS covid_beds,
    d.week <> a.week AS is_filled
FROM (FROM days WHERE dayname(week) = 'Friday') d
ASOF JOIN known a ON a.hospital_pk = d.hospital_pk AND d.week >= a.week
ASOF JOIN known b ON b.hospital_pk = d.hospital_pk AND d.week <= b.week
