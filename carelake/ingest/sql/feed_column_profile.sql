-- The kinds of field in each measure of each weekly load.
WITH fields AS (
    FROM ({{weekly_fields}}) UNPIVOT INCLUDE NULLS (field FOR column_name IN (COLUMNS('_avg$')))
), figures AS (
    SELECT row_id, column_name, figure
    FROM ({{weekly_typed}}) UNPIVOT (figure FOR column_name IN (COLUMNS('_avg$')))
)
SELECT load_id, column_name,
    count(*) FILTER (field IS NULL) AS num_missing,
    count(field) - count(figure) AS num_unreadable,
    count(*) FILTER (figure = -999999) AS num_suppressed,
    count(*) FILTER (figure < 0 AND figure <> -999999) AS num_negative,
    count(*) FILTER (figure >= 0) AS num_valid,
    (min(figure) FILTER (figure >= 0))::DOUBLE AS min_value,
    (max(figure) FILTER (figure >= 0))::DOUBLE AS max_value,
    avg(figure) FILTER (figure >= 0) AS mean_value
FROM fields LEFT JOIN figures USING (row_id, column_name)
GROUP BY load_id, column_name
