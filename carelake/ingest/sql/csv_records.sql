-- The lines of `csv_lines` as lists of fields, null where the quoting is broken.
WITH lines AS (
    SELECT *, line_no = min(line_no) OVER (PARTITION BY file_name) AS is_header FROM csv_lines
), stripped AS (
    SELECT *, regexp_replace(
        CASE WHEN is_header THEN regexp_replace(line_text, '^\x{FEFF}', '') ELSE line_text END,
        '\r$', '') AS body
    FROM lines
)
SELECT * EXCLUDE (line_text, body),
    CASE WHEN regexp_full_match(body || ',', '(("([^"]|"")*"|[^",]*),)+')
        THEN list_transform(
            regexp_extract_all(body || ',', '("([^"]|"")*"|[^",]*),', 1),
            lambda f: CASE WHEN f[1] = '"' THEN replace(f[2:-2], '""', '"') ELSE f END)
    END AS fields
FROM stripped
WHERE is_header OR body <> ''
