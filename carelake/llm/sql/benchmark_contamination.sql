WITH texts AS (
  SELECT true AS is_item, item_id AS id, text FROM benchmark
  UNION ALL SELECT false, doc_id, text FROM documents),
worded AS MATERIALIZED (
  SELECT is_item, id, row_number() OVER () AS row_no,
    regexp_extract_all(
      translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
      '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
  FROM texts),
widths AS (SELECT DISTINCT least(len(words), 10) AS width FROM worded WHERE is_item AND words != []),
windows AS MATERIALIZED (
  SELECT is_item, id, row_no, width,
    unnest(range(1, len(words) - width + 2)) AS first_word,
    unnest([array_to_string(words[n : n + width - 1], ' ')
      FOR n IN range(1, len(words) - width + 2)]) AS phrase
  FROM worded JOIN widths ON NOT is_item OR width = least(len(words), 10)),
hits AS (
  SELECT document.row_no, item.id::VARCHAR AS item_id,
    unnest(range(document.first_word, document.first_word + document.width)) AS word_no
  FROM windows document JOIN windows item USING (phrase)
  WHERE item.is_item AND NOT document.is_item)
SELECT id AS doc_id, len(words) AS n_words, count(DISTINCT word_no) AS n_hit,
  count(DISTINCT [item_id]) FILTER (word_no IS NOT NULL) AS n_items,
  sha256(coalesce(string_agg(DISTINCT item_id, ',' ORDER BY item_id), '')) AS items_sha256,
  count(word_no) > 0 AS contaminated
FROM worded LEFT JOIN hits USING (row_no)
WHERE NOT is_item
GROUP BY row_no, id, len(words)
