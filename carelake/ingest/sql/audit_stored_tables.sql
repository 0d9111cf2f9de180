-- The rows that break each rule of each stored table.
WITH hospital_rules AS (
    SELECT 'hospitals' AS table_name, count(*) AS rows_checked,
        count(*) FILTER (hospital_pk IS NULL OR copies > 1) AS primary_key,
        count(*) FILTER (length(state) > 2 OR length(zip) > 5) AS width
    FROM (SELECT *, count(*) OVER (PARTITION BY hospital_pk) AS copies FROM hospitals)
), weekly_rules AS (
    SELECT 'logistics' AS table_name, count(*) AS rows_checked,
        count(*) FILTER (hospital_pk IS NULL OR collection_week IS NULL OR copies > 1)
            AS primary_key,
        count(*) FILTER (NOT EXISTS (FROM hospitals h WHERE h.hospital_pk = l.hospital_pk))
            AS foreign_key,
        count(*) FILTER (collection_week > DATE '2023-06-30') AS not_future,
        count(*) FILTER (list_min([*COLUMNS('_avg$')]) < 0) AS non_negative,
        count(*) FILTER (total_icu_beds_7_day_avg < icu_beds_used_7_day_avg) AS icu_capacity
    FROM (
        SELECT *, count(*) OVER (PARTITION BY hospital_pk, collection_week) AS copies FROM logistics
    ) l
), quality_rules AS (
    SELECT 'quality' AS table_name, count(*) AS rows_checked,
        count(*) FILTER (hospital_pk IS NULL OR last_updated IS NULL OR copies > 1) AS primary_key,
        count(*) FILTER (NOT EXISTS (FROM hospitals h WHERE h.hospital_pk = q.hospital_pk))
            AS foreign_key,
        count(*) FILTER (last_updated > DATE '2023-06-30') AS not_future
    FROM (SELECT *, count(*) OVER (PARTITION BY hospital_pk, last_updated) AS copies FROM quality) q
)
SELECT table_name, rule_name, rows_checked, violations, violations = 0 AS passed
FROM (
    UNPIVOT (
        FROM hospital_rules UNION ALL BY NAME FROM weekly_rules UNION ALL BY NAME FROM quality_rules
    )
    ON COLUMNS(* EXCLUDE (table_name, rows_checked)) INTO NAME rule_name VALUE violations
)
