-- Each week's records after the weekly feed, and how many are new.
SELECT collection_week, count(*) AS num_records,
    count(*) - count(earlier.hospital_pk) AS num_added,
    count(*) FILTER (hospital_pk NOT IN (SELECT hospital_pk FROM hospitals)) AS num_new_hospitals,
    sum(loaded.inpatient_beds_used_covid_7_day_avg)::DOUBLE AS covid_beds
FROM ({{loaded_logistics}}) loaded LEFT JOIN logistics earlier USING (hospital_pk, collection_week)
GROUP BY collection_week
