-- The store after both feeds, compared with the store after all but three days of them.
WITH days AS (SELECT unnest([DATE '2022-12-16', DATE '2023-04-10', DATE '2023-06-05'])),
kept_weekly AS (FROM weekly_feed WHERE received_on NOT IN (FROM days)),
kept_quality AS (FROM quality_feed WHERE received_on NOT IN (FROM days)),
kept_hospitals AS (
    WITH weekly_feed AS (FROM kept_weekly), quality_feed AS (FROM kept_quality)
    FROM ({{hospitals_after_both}})
),
kept_records AS (WITH weekly_feed AS (FROM kept_weekly) FROM ({{loaded_logistics}})),
kept_snapshots AS (WITH quality_feed AS (FROM kept_quality) FROM ({{loaded_quality}})),
losses AS (
    SELECT hospital_pk, k.hospital_pk IS NULL AS gone
    FROM (FROM ({{loaded_logistics}}) EXCEPT FROM kept_records)
    LEFT JOIN kept_records k USING (hospital_pk, collection_week)
    UNION ALL
    SELECT hospital_pk, k.hospital_pk IS NULL
    FROM (FROM ({{loaded_quality}}) EXCEPT FROM kept_snapshots)
    LEFT JOIN kept_snapshots k USING (hospital_pk, last_updated)
)
SELECT h.hospital_pk, k.* EXCLUDE hospital_pk,
    CASE
        WHEN k.hospital_pk IS NULL THEN 'removed'
        WHEN k IS DISTINCT FROM h THEN 'changed'
        ELSE 'unchanged'
    END AS action,
    (SELECT count(*) FROM losses WHERE hospital_pk = h.hospital_pk AND gone) AS facts_removed,
    (SELECT count(*) FROM losses WHERE hospital_pk = h.hospital_pk AND NOT gone) AS facts_replaced,
    (SELECT sum(inpatient_beds_used_covid_7_day_avg)::DOUBLE
        FROM kept_records WHERE hospital_pk = h.hospital_pk) AS covid_beds
FROM ({{hospitals_after_both}}) h LEFT JOIN kept_hospitals k ON k.hospital_pk = h.hospital_pk
