-- Each placed hospital with the totals of all that steps of at most 10 km lead it to.
WITH RECURSIVE links AS (
    SELECT a, b FROM ({{hospital_distances}}) WHERE km <= 10
), reached(a, b) AS (
    FROM links
    UNION
    SELECT reached.a, links.b FROM reached JOIN links ON links.a = reached.b
)
SELECT a AS hospital_pk, min(b) AS area_pk, count(*) AS area_size,
    coalesce(sum(adult_beds), 0)::DOUBLE AS area_adult_beds,
    coalesce(sum(adult_used), 0)::DOUBLE AS area_adult_used
FROM reached
LEFT JOIN ({{weekly_figures}}) f ON f.hospital_pk = b AND week = ({{selected_week}})
GROUP BY a
