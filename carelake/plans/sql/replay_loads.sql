-- Every hospital after both feeds, with its fact counts.
WITH records AS ({{loaded_logistics}}), snapshots AS ({{loaded_quality}})
SELECT *,
    (SELECT count(*) FROM records r WHERE r.hospital_pk = h.hospital_pk) AS logistics_rows,
    (SELECT count(*) FROM snapshots s WHERE s.hospital_pk = h.hospital_pk) AS quality_rows
FROM ({{hospitals_after_both}}) h
