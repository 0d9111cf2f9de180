-- Silences of more than 14 days after a day on which a hospital was heard.
SELECT hospital_pk, received_on AS last_heard,
    lead(received_on) OVER (PARTITION BY hospital_pk ORDER BY received_on) AS resumed_on,
    (coalesce(resumed_on, (SELECT max(received_on) FROM weekly_feed)) - received_on)::INTEGER
        AS silent_days
FROM (
    SELECT DISTINCT hospital_pk, received_on FROM ({{weekly_outcomes}}) WHERE reject_reason IS NULL
)
QUALIFY silent_days > 14
