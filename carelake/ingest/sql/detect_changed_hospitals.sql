-- Quality rows that describe a stored hospital differently.
SELECT q.row_id, hospital_pk, q.state, q.hospital_name, q.address, q.city, q.zip,
    concat_ws(',',
        CASE WHEN q.address IS DISTINCT FROM h.address THEN 'address' END,
        CASE WHEN q.city IS DISTINCT FROM h.city THEN 'city' END,
        CASE WHEN q.hospital_name IS DISTINCT FROM h.hospital_name THEN 'hospital_name' END,
        CASE WHEN q.state IS DISTINCT FROM h.state THEN 'state' END,
        CASE WHEN q.zip IS DISTINCT FROM h.zip THEN 'zip' END) AS changed_columns
FROM ({{clean_quality}}) q JOIN hospitals h USING (hospital_pk)
WHERE changed_columns <> ''
