-- Every weekly row, typed, with the first reason to reject it.
SELECT *,
    CASE
        WHEN hospital_pk IS NULL OR length(hospital_pk) <> 6 THEN 'bad_key'
        WHEN measures_read + (fips_code IS NOT NULL)::INTEGER < numbers_given THEN 'bad_number'
        WHEN total_icu_beds_7_day_avg IS NULL OR icu_beds_used_7_day_avg IS NULL THEN 'icu_missing'
        WHEN total_icu_beds_7_day_avg < icu_beds_used_7_day_avg THEN 'icu_over_capacity'
        WHEN collection_week IS NULL THEN 'bad_date'
        WHEN collection_week > {{today}} THEN 'future_date'
        WHEN length(zip) > 5 THEN 'too_wide'
    END AS reject_reason
FROM ({{weekly_typed}})
