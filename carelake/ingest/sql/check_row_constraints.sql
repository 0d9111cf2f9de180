-- Raw values that are negative, over ICU capacity or in the future.
WITH typed AS ({{weekly_typed}})
SELECT 'weekly' AS feed, row_id, 'non_negative' AS rule_name, column_name
FROM (UNPIVOT typed ON COLUMNS('_avg$') INTO NAME column_name VALUE figure) WHERE figure < 0
UNION ALL
SELECT 'weekly', row_id, 'icu_capacity', 'icu_beds_used_7_day_avg'
FROM typed WHERE total_icu_beds_7_day_avg < icu_beds_used_7_day_avg
UNION ALL
SELECT 'weekly', row_id, 'not_future', 'collection_week'
FROM typed WHERE collection_week > DATE '2023-06-30'
UNION ALL
SELECT 'quality', row_id, 'not_future', 'release_date'
FROM quality_feed WHERE release_date > DATE '2023-06-30'
