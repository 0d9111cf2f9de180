-- Mean occupancy by rating in the selected week.
SELECT * EXCLUDE week
FROM ({{usage_by_rating_all_weeks}})
WHERE week = ({{selected_week}})
ORDER BY quality_rating NULLS LAST
