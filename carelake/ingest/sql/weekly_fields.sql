-- The weekly feed with missing fields as nulls.
SELECT row_id, load_id, received_on,
    CASE WHEN COLUMNS(* EXCLUDE (row_id, load_id, received_on)) NOT IN ({{missing_tokens}})
        THEN COLUMNS(* EXCLUDE (row_id, load_id, received_on)) END
FROM weekly_feed
