-- Where the feeds' latest descriptions of a hospital differ.
WITH weekly AS (
    FROM (FROM ({{clean_weekly}}) QUALIFY row_id = max(row_id) OVER (PARTITION BY hospital_pk))
    UNPIVOT INCLUDE NULLS
        (weekly_value FOR column_name IN (state, hospital_name, address, city, zip))
), released AS (
    FROM (FROM ({{clean_quality}}) QUALIFY row_id = max(row_id) OVER (PARTITION BY hospital_pk))
    UNPIVOT INCLUDE NULLS
        (quality_value FOR column_name IN (state, hospital_name, address, city, zip))
)
SELECT hospital_pk, column_name, weekly_value, quality_value,
    CASE
        WHEN weekly_value IS NULL OR quality_value IS NULL THEN 'one_missing'
        WHEN translate(weekly_value, {{plain_letters}})
            = translate(quality_value, {{plain_letters}}) THEN 'spelling'
        ELSE 'different'
    END AS kind
FROM weekly JOIN released USING (hospital_pk, column_name)
WHERE weekly_value IS DISTINCT FROM quality_value
