-- The quality feed with missing fields as nulls.
SELECT row_id, load_id, received_on, release_date,
    CASE WHEN COLUMNS(* EXCLUDE (row_id, load_id, received_on, release_date))
            NOT IN ({{missing_tokens}})
        THEN COLUMNS(* EXCLUDE (row_id, load_id, received_on, release_date)) END
FROM quality_feed
