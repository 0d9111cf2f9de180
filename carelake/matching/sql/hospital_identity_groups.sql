-- Each hospital with the least key and the number of the hospitals that links lead it to.
WITH RECURSIVE traits AS (
    SELECT hospital_pk, ltrim(hospital_pk, '0') AS short_key, nullif(zip, '') AS zip,
        nullif(translate(hospital_name, {{plain_letters}}), '') AS name,
        nullif(translate(address, {{plain_letters}}), '') AS address
    FROM hospitals
), links(a, b) AS (
    SELECT x.hospital_pk, y.hospital_pk FROM traits x JOIN traits y USING (short_key)
    UNION ALL
    SELECT x.hospital_pk, y.hospital_pk FROM traits x JOIN traits y USING (zip)
    WHERE x.name = y.name OR x.address = y.address
), reached(a, b) AS (
    SELECT hospital_pk, hospital_pk FROM hospitals
    UNION
    SELECT reached.a, links.b FROM reached JOIN links ON links.a = reached.b
)
SELECT a AS hospital_pk, min(b) AS group_pk, count(*) AS group_size FROM reached GROUP BY a
