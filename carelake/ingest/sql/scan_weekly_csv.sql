-- The usable weekly CSV lines as feed columns.
WITH usable AS (
    SELECT file_name, line_no,
        list_transform(
            list_transform(required, lambda name: fields[list_position(header, name)]),
            lambda text: CASE WHEN text NOT IN ({{missing_tokens}}) THEN text END) AS v
    FROM ({{weekly_records}})
    WHERE NOT is_header AND list_has_all(header, required) AND len(fields) <= len(header)
)
SELECT file_name, line_no, v[1] AS hospital_pk, v[2] AS collection_week,
    v[3] AS all_adult_hospital_beds_7_day_avg,
    v[4] AS all_pediatric_inpatient_beds_7_day_avg,
    v[5] AS all_adult_hospital_inpatient_bed_occupied_7_day_avg,
    v[6] AS all_pediatric_inpatient_bed_occupied_7_day_avg,
    v[7] AS total_icu_beds_7_day_avg,
    v[8] AS icu_beds_used_7_day_avg,
    v[9] AS inpatient_beds_used_covid_7_day_avg,
    v[10] AS staffed_icu_adult_patients_confirmed_covid_7_day_avg,
    v[11] AS state, v[12] AS hospital_name, v[13] AS address, v[14] AS city, v[15] AS zip,
    v[16] AS fips_code, v[17] AS geocoded_hospital_address
FROM usable
