-- The accepted quality rows, cleaned.
SELECT row_id, facility_id AS hospital_pk, release_date AS last_updated,
    CASE WHEN regexp_full_match(hospital_overall_rating, '[0-9]+')
        THEN TRY_CAST(hospital_overall_rating AS INTEGER) END AS hospital_overall_rating,
    hospital_ownership,
    translate(emergency_services, 'YES', 'yes') = 'yes' AS emergency_services,
    state, facility_name AS hospital_name, address, city, zip_code AS zip
FROM ({{quality_outcomes}})
WHERE reject_reason IS NULL
