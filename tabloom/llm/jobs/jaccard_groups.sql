WITH RECURSIVE split AS (
  SELECT doc_id, regexp_extract_all(
    translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
    '[^\x20\x09-\x0D]+') AS words
  FROM documents
), word AS (
  SELECT doc_id, len(words) AS n, unnest(words) AS word, generate_subscripts(words, 1) AS place
  FROM split
), shingle AS (
  SELECT DISTINCT doc_id, concat_ws(' ', word, lead(word) OVER w, lead(word, 2) OVER w) AS shingle
  FROM word
  WINDOW w AS (PARTITION BY doc_id ORDER BY place)
  QUALIFY place <= greatest(n - 2, 1)
), sized AS (
  SELECT doc_id, count(shingle) AS n_shingles FROM documents LEFT JOIN shingle USING (doc_id)
  GROUP BY doc_id
), link AS MATERIALIZED (
  SELECT a, b
  FROM (SELECT x.doc_id AS a, y.doc_id AS b, count(*) AS shared
        FROM shingle x JOIN shingle y USING (shingle) GROUP BY ALL)
  JOIN sized x ON a = x.doc_id JOIN sized y ON b = y.doc_id
  WHERE 100 * shared >= 90 * (x.n_shingles + y.n_shingles - shared)
), reach AS (
  SELECT doc_id, doc_id AS other FROM documents
  UNION SELECT doc_id, b FROM reach JOIN link ON other = a
)
SELECT doc_id, n_shingles, min(other) AS component_id FROM sized JOIN reach USING (doc_id)
GROUP BY ALL
