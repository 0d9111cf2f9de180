-- For each strained hospital, the three nearest within 50 km that have five ICU beds free.
WITH figures AS (
    FROM ({{weekly_figures}}) WHERE week = ({{selected_week}})
), distances AS ({{hospital_distances}}
), options AS (
    SELECT a, b, km, icu_beds - icu_used AS free_beds
    FROM distances JOIN figures ON hospital_pk = b
    WHERE a <> b AND km <= 50 AND icu_beds - icu_used >= 5
)
SELECT hospital_pk, row_number() OVER (PARTITION BY hospital_pk ORDER BY km, b) AS row_no,
    b AS target_pk, km AS distance_km, free_beds::DOUBLE AS free_icu_beds
FROM figures LEFT JOIN options ON a = hospital_pk
WHERE icu_beds > 0 AND icu_used::DECIMAL(30, 6) * 10 >= icu_beds::DECIMAL(30, 6) * 9
    AND hospital_pk IN (SELECT a FROM distances)
QUALIFY row_no <= 3
