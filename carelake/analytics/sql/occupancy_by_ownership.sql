-- Monthly adult occupancy by the ownership and emergency flag then in force.
SELECT date_trunc('month', week)::DATE AS month_start, hospital_ownership, emergency_services,
    count(*) AS num_records, count(DISTINCT f.hospital_pk) AS num_hospitals,
    sum(adult_used) / sum(adult_beds) AS pooled_usage,
    median(adult_used / adult_beds) AS median_usage
FROM ({{weekly_figures}}) f
ASOF LEFT JOIN quality q ON f.hospital_pk = q.hospital_pk AND f.week >= q.last_updated
WHERE adult_beds > 0 AND adult_used IS NOT NULL
GROUP BY ALL
