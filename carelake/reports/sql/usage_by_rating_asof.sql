-- Mean occupancy in the selected week by the rating held then.
SELECT hospital_overall_rating AS quality_rating, count(*) AS num_hospitals,
    avg(adult_used / nullif(adult_beds, 0)) AS average_adult_bed_usage,
    avg(pediatric_used / nullif(pediatric_beds, 0)) AS average_pediatric_bed_usage
FROM ({{weekly_figures}}) f
ASOF JOIN quality q ON f.hospital_pk = q.hospital_pk AND f.week >= q.last_updated
WHERE week = ({{selected_week}})
GROUP BY hospital_overall_rating
