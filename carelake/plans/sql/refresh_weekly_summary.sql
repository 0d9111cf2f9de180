-- The summary by week and state, made afresh from all final records.
SELECT collection_week, state, count(*) AS num_records,
    coalesce(sum(all_adult_hospital_beds_7_day_avg), 0)::DOUBLE AS adult_beds,
    coalesce(sum(all_adult_hospital_inpatient_bed_occupied_7_day_avg), 0)::DOUBLE AS adult_used,
    coalesce(sum(inpatient_beds_used_covid_7_day_avg), 0)::DOUBLE AS covid_beds
FROM ({{loaded_logistics}}) LEFT JOIN hospitals USING (hospital_pk)
GROUP BY collection_week, state
