-- What becomes of the rejected rows when they are mended and loaded a week later.
WITH quarantined AS MATERIALIZED ({{rejected_rows}}),
all_hospitals AS ({{hospitals_after_both}}),
all_records AS ({{loaded_logistics}}),
all_snapshots AS ({{loaded_quality}}),
mended_weekly AS (
    SELECT * REPLACE (
        trim(hospital_pk, ' ') AS hospital_pk, regexp_replace(zip, '^(\d{5})-\d{4}$', '\1') AS zip)
    FROM weekly_feed WHERE row_id IN (SELECT row_id FROM quarantined WHERE feed = 'weekly')
), mended_quality AS (
    SELECT * REPLACE (
        trim(facility_id, ' ') AS facility_id,
        regexp_replace(zip_code, '^(\d{5})-\d{4}$', '\1') AS zip_code)
    FROM quality_feed WHERE row_id IN (SELECT row_id FROM quarantined WHERE feed = 'quality')
)
FROM (
    WITH hospitals AS (FROM all_hospitals),
    logistics AS (FROM all_records),
    quality AS (FROM all_snapshots),
    weekly_feed AS (FROM mended_weekly),
    quality_feed AS (FROM mended_quality),
    judged AS (
        SELECT 'weekly' AS feed, row_id, reject_reason, hospital_pk, collection_week AS key_date,
            row_id IN (SELECT row_id FROM ({{append_logistics today=resubmission_day}})) AS adds
        FROM ({{weekly_outcomes today=resubmission_day}})
        UNION ALL
        SELECT 'quality', row_id, reject_reason, facility_id, release_date,
            row_id IN (SELECT row_id FROM ({{append_quality today=resubmission_day}}))
        FROM ({{quality_outcomes today=resubmission_day}})
    )
    SELECT feed, row_id, q.reject_reason AS first_reason,
        if(j.reject_reason IS NULL, if(adds, 'inserted', 'skipped'), 'rejected') AS outcome,
        j.reject_reason, h.hospital_pk, if(j.reject_reason IS NULL, key_date, NULL) AS key_date,
        h.hospital_name
    FROM quarantined q JOIN judged j USING (feed, row_id)
    LEFT JOIN ({{hospitals_after_both today=resubmission_day}}) h
        ON h.hospital_pk = if(j.reject_reason IS NULL, j.hospital_pk, NULL)
)
