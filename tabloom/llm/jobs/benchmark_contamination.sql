WITH split AS (
  SELECT is_item, id, regexp_extract_all(
    translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
    '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
  FROM (SELECT false AS is_item, doc_id AS id, text FROM documents
        UNION ALL SELECT true, item_id, text FROM benchmark)
), word AS (
  SELECT is_item, id, len(words) AS n, unnest(words) AS word, generate_subscripts(words, 1) AS place
  FROM split
), run AS (
  SELECT *, list(word) OVER (
    PARTITION BY is_item, id ORDER BY place ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING) AS ahead
  FROM word
), wanted AS (
  SELECT id AS item_id, ahead AS phrase FROM run WHERE is_item AND len(ahead) = least(n, 10)
), hit AS (
  SELECT id, item_id::VARCHAR AS item, unnest(range(place, place + size)) AS place
  FROM run, (SELECT DISTINCT len(phrase) AS size FROM wanted), wanted
  WHERE NOT is_item AND len(ahead) >= size AND ahead[:size] = phrase
), found AS (
  SELECT id, count(DISTINCT place) AS n_hit, count(DISTINCT item) AS n_items,
    string_agg(DISTINCT item, ',' ORDER BY item) AS items
  FROM hit GROUP BY id
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit,
  coalesce(n_items, 0) AS n_items, sha256(coalesce(items, '')) AS items_sha256,
  found.id IS NOT NULL AS contaminated
FROM split LEFT JOIN found USING (id)
WHERE NOT is_item
