-- The weekly records under short names.
SELECT hospital_pk, collection_week AS week,
    all_adult_hospital_beds_7_day_avg AS adult_beds,
    all_pediatric_inpatient_beds_7_day_avg AS pediatric_beds,
    all_adult_hospital_inpatient_bed_occupied_7_day_avg AS adult_used,
    all_pediatric_inpatient_bed_occupied_7_day_avg AS pediatric_used,
    total_icu_beds_7_day_avg AS icu_beds,
    icu_beds_used_7_day_avg AS icu_used,
    inpatient_beds_used_covid_7_day_avg AS covid_beds,
    staffed_icu_adult_patients_confirmed_covid_7_day_avg AS covid_icu
FROM logistics
