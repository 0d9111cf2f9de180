-- The dashboard of a store that started empty and loaded all CSV files.
WITH arrivals AS ({{csv_arrivals}}),
weekly_feed AS (SELECT * EXCLUDE release_date FROM arrivals WHERE feed = 'weekly'),
quality_feed AS (FROM arrivals WHERE feed = 'quality'),
no_hospitals AS (FROM hospitals WHERE false),
no_records AS (FROM logistics WHERE false),
no_snapshots AS (FROM quality WHERE false),
all_hospitals AS (WITH hospitals AS (FROM no_hospitals) FROM ({{hospitals_after_both}})),
all_records AS (WITH logistics AS (FROM no_records) FROM ({{loaded_logistics}})),
all_snapshots AS (WITH quality AS (FROM no_snapshots) FROM ({{loaded_quality}}))
FROM (
    WITH hospitals AS (FROM all_hospitals),
    logistics AS (FROM all_records),
    quality AS (FROM all_snapshots)
    FROM ({{weekly_dashboard}})
)
