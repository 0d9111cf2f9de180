-- Pairs in one zip whose plain names are at most three edits apart. `levenshtein` counts bytes, so
-- the other characters of a pair first take the places of ASCII ones that it does not use.
WITH named AS (
    SELECT hospital_pk, zip, translate(hospital_name, {{plain_letters}}) AS name
    FROM hospitals
    WHERE zip <> '' AND name <> ''
), pairs AS (
    SELECT a.hospital_pk AS hospital_pk_a, b.hospital_pk AS hospital_pk_b, zip,
        a.name AS name_a, b.name AS name_b,
        coalesce(array_to_string(
            list_distinct(regexp_extract_all(a.name || b.name, '[^\x00-\x7F]')), ''), '') AS wide,
        array_to_string(list_filter(
            list_transform(range(1, 128), lambda code: chr(code::INTEGER)),
            lambda letter: NOT contains(a.name || b.name, letter)), '') AS unused
    FROM named a JOIN named b USING (zip)
    WHERE a.hospital_pk < b.hospital_pk AND abs(length(a.name) - length(b.name)) <= 3
)
SELECT hospital_pk_a, hospital_pk_b, zip,
    levenshtein(translate(name_a, wide, unused), translate(name_b, wide, unused))::INTEGER
        AS name_distance
FROM pairs
WHERE name_distance <= 3
