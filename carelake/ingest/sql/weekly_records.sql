-- The records of the weekly files, each with its file's header and the headers required.
WITH csv_lines AS (SELECT * FROM weekly_csv), records AS ({{csv_records}})
SELECT r.file_name, r.line_no, r.is_header, r.fields, coalesce(h.fields, []) AS header,
    ['hospital_pk', 'collection_week',
        'all_adult_hospital_beds_7_day_avg',
        'all_pediatric_inpatient_beds_7_day_avg',
        'all_adult_hospital_inpatient_bed_occupied_7_day_avg',
        'all_pediatric_inpatient_bed_occupied_7_day_avg',
        'total_icu_beds_7_day_avg',
        'icu_beds_used_7_day_avg',
        'inpatient_beds_used_covid_7_day_avg',
        'staffed_icu_adult_patients_confirmed_covid_7_day_avg',
        'state', 'hospital_name', 'address', 'city', 'zip', 'fips_code',
        'geocoded_hospital_address'] AS required
FROM records r JOIN records h ON h.file_name = r.file_name AND h.is_header
