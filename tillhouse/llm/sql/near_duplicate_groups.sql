WITH RECURSIVE words AS (
  SELECT doc_id, unnest(list) AS word, generate_subscripts(list, 1) AS place, len(list) AS n_words
  FROM (
    SELECT doc_id, regexp_extract_all(
      translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
      '[^\x20\x09-\x0D]+') AS list
    FROM documents)
), shingles AS (
  SELECT DISTINCT doc_id, string_agg(word, ' ') OVER (
    PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING) AS shingle
  FROM words
  QUALIFY place = 1 OR place + 4 <= n_words
), sizes AS (
  SELECT doc_id, count(shingle) AS n_shingles
  FROM documents LEFT JOIN shingles USING (doc_id)
  GROUP BY doc_id
), shared AS (
  SELECT a.doc_id AS own, b.doc_id AS other, count(*) AS n_shared
  FROM shingles a JOIN shingles b USING (shingle)
  GROUP BY ALL
), links AS (
  SELECT own, other
  FROM shared JOIN sizes a ON a.doc_id = own JOIN sizes b ON b.doc_id = other
  WHERE 100 * n_shared >= 80 * (a.n_shingles + b.n_shingles - n_shared)
), reached(doc_id, other) AS (
  SELECT doc_id, doc_id FROM documents
  UNION
  SELECT doc_id, links.other FROM reached JOIN links ON own = reached.other
)
SELECT doc_id, n_shingles, min(other) AS component_id
FROM sizes JOIN reached USING (doc_id)
GROUP BY ALL
