-- The records of the quality files, each with its file's header and release date.
WITH csv_lines AS (SELECT * FROM quality_csv), records AS ({{csv_records}})
SELECT r.file_name, r.line_no, r.is_header, r.fields, coalesce(h.fields, []) AS header,
    ['Facility ID', 'Facility Name', 'Address', 'City', 'State', 'ZIP Code', 'Hospital Ownership',
        'Emergency Services', 'Hospital overall rating'] AS required,
    CASE WHEN regexp_full_match(h.release_date, '\d{4}-\d\d?-\d\d?') AND h.release_date >= '0001'
        THEN TRY_CAST(h.release_date AS DATE) END AS release_date
FROM records r JOIN records h ON h.file_name = r.file_name AND h.is_header
