WITH worded AS (
  SELECT doc_id, item_id, regexp_extract_all(
    translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
    '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
  FROM (SELECT doc_id, NULL AS item_id, text FROM documents
        UNION ALL SELECT NULL, CAST(item_id AS VARCHAR), text FROM benchmark)),
items AS (
  SELECT item_id, words, least(len(words), 10) AS width FROM worded WHERE doc_id IS NULL AND len(words) > 0),
windows AS (
  SELECT item_id, unnest([array_to_string(words[i:i + width - 1], ' ')
                          FOR i IN range(1, len(words) - width + 2)]) AS passage FROM items),
passages AS (
  SELECT doc_id, width, unnest(range(1, len(words) - width + 2)) AS place,
    unnest([array_to_string(words[i:i + width - 1], ' ')
            FOR i IN range(1, len(words) - width + 2)]) AS passage
  FROM worded, (SELECT DISTINCT width FROM items) WHERE doc_id IS NOT NULL),
hits AS (
  SELECT doc_id, count(DISTINCT word) AS n_hit, count(DISTINCT item_id) AS n_items,
    string_agg(DISTINCT item_id, ',' ORDER BY item_id) AS listed
  FROM (SELECT doc_id, item_id, unnest(range(place, place + width)) AS word
        FROM passages JOIN windows USING (passage))
  GROUP BY doc_id)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(n_items, 0) AS n_items,
  sha256(coalesce(listed, '')) AS items_sha256, n_hit IS NOT NULL AS contaminated
FROM worded LEFT JOIN hits USING (doc_id) WHERE doc_id IS NOT NULL
