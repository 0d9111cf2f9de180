-- The usable quality CSV lines as feed columns.
WITH usable AS (
    SELECT file_name, line_no, release_date,
        list_transform(
            list_transform(required, lambda name: fields[list_position(header, name)]),
            lambda text: CASE WHEN text NOT IN ({{missing_tokens}}) THEN text END) AS v
    FROM ({{quality_records}})
    WHERE NOT is_header AND list_has_all(header, required) AND len(fields) <= len(header)
        AND release_date <= DATE '2023-06-30'
)
SELECT file_name, line_no, release_date, v[1] AS facility_id, v[2] AS facility_name,
    v[3] AS address, v[4] AS city, v[5] AS state, v[6] AS zip_code, v[7] AS hospital_ownership,
    v[8] AS emergency_services, v[9] AS hospital_overall_rating
FROM usable
