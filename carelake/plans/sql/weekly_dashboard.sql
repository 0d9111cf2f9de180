-- The rows of the seven reports for the newest week.
WITH reports AS (
    SELECT 'records_loaded' AS report, row_number() OVER (ORDER BY week DESC) AS row_no, week,
        NULL::VARCHAR AS label, [num_records]::DOUBLE[] AS v
    FROM ({{records_loaded selected_week=newest_week}})
    UNION ALL
    SELECT 'bed_utilization', row_number() OVER (ORDER BY week DESC), week, NULL, [*COLUMNS('beds')]
    FROM ({{bed_utilization selected_week=newest_week}})
    UNION ALL
    SELECT 'usage_by_rating', row_number() OVER (ORDER BY quality_rating NULLS LAST), NULL,
        quality_rating::VARCHAR, [*COLUMNS('usage')]
    FROM ({{usage_by_rating selected_week=newest_week}})
    UNION ALL
    SELECT 'beds_used_trend', row_number() OVER (ORDER BY week), week, NULL, [*COLUMNS('usage')]
    FROM ({{beds_used_trend selected_week=newest_week}})
    UNION ALL
    SELECT 'state_covid_increase', row_no, NULL, state, [*COLUMNS('cases')]
    FROM ({{state_covid_increase selected_week=newest_week}})
    UNION ALL
    SELECT 'hospital_covid_change', row_no, NULL, hospital_name, [*COLUMNS('cases')]
    FROM ({{hospital_covid_change selected_week=newest_week}})
    UNION ALL
    SELECT 'non_reporting_hospitals', row_no, last_reported_date, hospital_name, []
    FROM ({{non_reporting_hospitals selected_week=newest_week}})
)
SELECT report, ({{newest_week}}) AS selected_week, row_no, week, label,
    v[1] AS value_1, v[2] AS value_2, v[3] AS value_3, v[4] AS value_4, v[5] AS value_5
FROM reports
