-- Each weekly record with its hospital and the snapshot then in force.
SELECT l.*, state, hospital_name, city, fips_code, q.* EXCLUDE hospital_pk
FROM logistics l
LEFT JOIN hospitals h ON h.hospital_pk = l.hospital_pk
ASOF LEFT JOIN quality q ON q.hospital_pk = l.hospital_pk AND l.collection_week >= q.last_updated
