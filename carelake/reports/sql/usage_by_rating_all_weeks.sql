-- Mean occupancy per week under every rating that a hospital has ever had.
SELECT week, quality_rating,
    avg(adult_used / nullif(adult_beds, 0)) AS average_adult_bed_usage,
    avg(pediatric_used / nullif(pediatric_beds, 0)) AS average_pediatric_bed_usage
FROM ({{weekly_figures}})
JOIN (SELECT DISTINCT hospital_pk, hospital_overall_rating AS quality_rating FROM quality)
    USING (hospital_pk)
GROUP BY week, quality_rating
