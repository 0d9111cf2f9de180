-- Stretches of 14 days or more between a hospital's records, or since its last.
SELECT hospital_pk, collection_week AS last_reported,
    lead(collection_week) OVER (PARTITION BY hospital_pk ORDER BY collection_week) AS resumed_on,
    ((coalesce(resumed_on, max(collection_week) OVER () + 7) - collection_week) // 7 - 1)::INTEGER
        AS weeks_missed
FROM logistics
QUALIFY weeks_missed >= 1
