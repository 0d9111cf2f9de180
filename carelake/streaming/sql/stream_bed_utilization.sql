-- Weekly totals over the first accepted row of each hospital and week.
WITH logistics AS (
    FROM ({{clean_weekly}})
    QUALIFY row_id = min(row_id) OVER (PARTITION BY hospital_pk, collection_week)
)
FROM ({{weekly_bed_totals}})
