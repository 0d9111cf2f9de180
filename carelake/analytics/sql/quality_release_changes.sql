-- Hospitals that a release added, dropped or changed against the one before.
WITH steps AS (
    SELECT last_updated AS newer, lag(last_updated) OVER (ORDER BY last_updated) AS older
    FROM (SELECT DISTINCT last_updated FROM quality)
    QUALIFY older IS NOT NULL
), involved AS (
    SELECT DISTINCT newer, older, hospital_pk
    FROM steps JOIN quality ON last_updated IN (newer, older)
)
SELECT newer AS last_updated, i.hospital_pk, older AS previous_release,
    CASE
        WHEN a.hospital_pk IS NULL THEN 'added'
        WHEN b.hospital_pk IS NULL THEN 'dropped'
        WHEN a.hospital_overall_rating IS DISTINCT FROM b.hospital_overall_rating
            OR a.hospital_ownership IS DISTINCT FROM b.hospital_ownership
            OR a.emergency_services IS DISTINCT FROM b.emergency_services THEN 'changed'
    END AS change_type,
    a.hospital_overall_rating AS old_rating, b.hospital_overall_rating AS new_rating
FROM involved i
LEFT JOIN quality a ON a.hospital_pk = i.hospital_pk AND a.last_updated = older
LEFT JOIN quality b ON b.hospital_pk = i.hospital_pk AND b.last_updated = newer
WHERE change_type IS NOT NULL
