-- The weekly records once the latest row of each key has won, with the action taken.
WITH latest AS (
    SELECT hospital_pk, collection_week, COLUMNS('_avg$')
    FROM ({{clean_weekly}})
    QUALIFY row_id = max(row_id) OVER (PARTITION BY hospital_pk, collection_week)
), changed AS (
    FROM latest EXCEPT FROM logistics
)
SELECT *, 'inserted' AS action FROM changed ANTI JOIN logistics USING (hospital_pk, collection_week)
UNION ALL
SELECT *, 'updated' FROM changed SEMI JOIN logistics USING (hospital_pk, collection_week)
UNION ALL
SELECT *, 'unchanged' FROM logistics ANTI JOIN changed USING (hospital_pk, collection_week)
