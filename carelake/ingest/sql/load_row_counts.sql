-- What became of the rows of each load.
WITH outcomes AS (
    SELECT 'weekly' AS feed, load_id, reject_reason IS NOT NULL AS rejected,
        row_id IN (SELECT row_id FROM ({{append_logistics}})) AS inserted
    FROM ({{weekly_outcomes}})
    UNION ALL
    SELECT 'quality', load_id, reject_reason IS NOT NULL,
        row_id IN (SELECT row_id FROM ({{append_quality}}))
    FROM ({{quality_outcomes}})
)
SELECT feed, load_id, count(*) AS rows_read, count(*) FILTER (rejected) AS rows_rejected,
    count(*) FILTER (NOT rejected AND NOT inserted) AS rows_skipped,
    count(*) FILTER (inserted) AS rows_inserted
FROM outcomes
GROUP BY feed, load_id
