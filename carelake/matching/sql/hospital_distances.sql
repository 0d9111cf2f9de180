-- The great-circle distance between any two placed hospitals within a degree of latitude.
WITH placed AS (
    SELECT hospital_pk, longitude, latitude
    FROM hospitals
    WHERE longitude BETWEEN -180 AND 180 AND latitude BETWEEN -90 AND 90
)
SELECT x.hospital_pk AS a, y.hospital_pk AS b,
    2 * 6371 * asin(sqrt(least(1,
        sin(radians(y.latitude - x.latitude) / 2) ** 2
        + cos(radians(x.latitude)) * cos(radians(y.latitude))
            * sin(radians(y.longitude - x.longitude) / 2) ** 2))) AS km
FROM placed x JOIN placed y ON y.latitude BETWEEN x.latitude - 1 AND x.latitude + 1
