-- Word vocabulary (count >= 2, top 1,000) of documents with doc_id mod 5 <> 0,
-- applied to the others with one out-of-vocabulary id.
WITH docs AS (
  SELECT doc_id, string_split(text, ' ') AS tokens FROM documents
), counts AS (
  SELECT token, count(*) AS frequency
  FROM (SELECT unnest(tokens) AS token FROM docs WHERE doc_id % 5 <> 0)
  WHERE token <> '' AND strpos(token, chr(10)) = 0 AND strpos(token, chr(13)) = 0
  GROUP BY token HAVING count(*) >= 2
), vocab AS (
  SELECT token, row_number() OVER (ORDER BY frequency DESC, token DESC) - 1 AS id
  FROM counts QUALIFY id < 1000
), size AS (SELECT count(*) AS v FROM vocab),
held AS (
  SELECT doc_id, unnest(tokens) AS token, unnest(range(len(tokens))) AS pos
  FROM docs WHERE doc_id % 5 = 0
), ids AS (
  SELECT h.doc_id, list(CAST(coalesce(v.id, (SELECT v FROM size)) AS BIGINT) ORDER BY h.pos) AS ids,
         CAST(sum(CASE WHEN v.id IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS n_oov
  FROM held h LEFT JOIN vocab v ON h.token = v.token GROUP BY h.doc_id
)
SELECT d.doc_id, i.ids, CAST(coalesce(len(i.ids), 0) AS BIGINT) AS n_tokens,
       coalesce(i.n_oov, 0) AS n_oov
FROM docs d LEFT JOIN ids i ON d.doc_id = i.doc_id
WHERE d.doc_id % 5 = 0
