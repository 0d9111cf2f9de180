-- The weekly feed with its week and numbers read, and null where they are unreadable.
WITH numbers AS (
    SELECT row_id, load_id, received_on, hospital_pk, state, hospital_name, address, city, zip,
        geocoded_hospital_address,
        trim(collection_week, ' ') AS week_text,
        list_count([*COLUMNS('_avg$|^fips_code$')]) AS numbers_given,
        CASE WHEN regexp_full_match(COLUMNS('_avg$|^fips_code$'), {{number_pattern}})
            THEN TRY_CAST(trim(COLUMNS('_avg$|^fips_code$'), ' ') AS DECIMAL(18, 6)) END
    FROM ({{weekly_fields}})
), dated AS (
    SELECT *, list_count([*COLUMNS('_avg$')]) AS measures_read,
        CASE
            WHEN regexp_matches(week_text, '^\d{4}-\d\d?-\d\d?($|[ T])')
                OR regexp_full_match(week_text, '\d{4}/\d\d?/\d\d?')
                THEN regexp_extract_all(week_text, '\d+')[:3]
            WHEN regexp_full_match(week_text, '\d\d?/\d\d?/\d{4}')
                THEN list_select(string_split(week_text, '/'), [3, 1, 2])
        END AS ymd
    FROM numbers
)
SELECT * EXCLUDE (week_text, ymd, fips_code),
    CASE WHEN ymd[1] <> '0000' THEN TRY_CAST(array_to_string(ymd, '-') AS DATE) END
        AS collection_week,
    CASE WHEN fips_code = floor(fips_code) THEN TRY_CAST(fips_code AS INTEGER) END AS fips_code
FROM dated
