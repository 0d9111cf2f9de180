-- Cleaned figures that differ from the ones kept for their key.
WITH offered AS (
    FROM ({{clean_weekly}})
    UNPIVOT INCLUDE NULLS (offered_value FOR column_name IN (COLUMNS('_avg$')))
), kept AS (
    FROM ({{loaded_logistics}})
    UNPIVOT INCLUDE NULLS (kept_value FOR column_name IN (COLUMNS('_avg$')))
)
SELECT row_id, column_name, hospital_pk, collection_week, kept_value, offered_value
FROM offered JOIN kept USING (hospital_pk, collection_week, column_name)
WHERE kept_value IS DISTINCT FROM offered_value
