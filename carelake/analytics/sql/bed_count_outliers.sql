-- Bed counts more than three times above or below the hospital's median.
WITH judged AS (
    SELECT hospital_pk, week, adult_beds::DECIMAL(30, 7) AS beds,
        median(adult_beds::DECIMAL(30, 7)) OVER (PARTITION BY hospital_pk) AS usual
    FROM ({{weekly_figures}})
)
SELECT hospital_pk, week AS collection_week, beds::DOUBLE AS adult_beds,
    usual::DOUBLE AS median_beds, if(beds > usual, 'high', 'low') AS direction
FROM judged
WHERE usual > 0 AND (beds > usual * 3 OR beds * 3 < usual)
