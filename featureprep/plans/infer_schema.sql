-- Kind, presence, value-count bounds and small string domain of every training feature.
WITH t AS (SELECT * FROM train_examples), n AS (SELECT count(*) AS total FROM t),
long AS (
  SELECT 'user_id' AS feature, 'int' AS kind, CASE WHEN user_id IS NULL THEN NULL ELSE 1 END AS c FROM t
  UNION ALL SELECT 'logged_at', 'int', CASE WHEN logged_at IS NULL THEN NULL ELSE 1 END FROM t
  UNION ALL SELECT 'query_tokens', 'bytes', len(query_tokens) FROM t
  UNION ALL SELECT 'title_tokens', 'bytes', len(title_tokens) FROM t
  UNION ALL SELECT 'category', 'bytes', len(category) FROM t
  UNION ALL SELECT 'tag_ids', 'int', len(tag_ids) FROM t
  UNION ALL SELECT 'dense', 'float', len(dense) FROM t
  UNION ALL SELECT 'label', 'int', CASE WHEN label IS NULL THEN NULL ELSE 1 END FROM t
  UNION ALL SELECT 'weight', 'float', CASE WHEN weight IS NULL THEN NULL ELSE 1 END FROM t
), stats AS (
  SELECT feature, kind, count(c) AS present, min(c) AS mn, max(c) AS mx FROM long GROUP BY feature, kind
), vals AS (
  SELECT 'query_tokens' AS feature, unnest(query_tokens) AS v FROM t
  UNION ALL SELECT 'title_tokens', unnest(title_tokens) FROM t
  UNION ALL SELECT 'category', unnest(category) FROM t
), doms AS (
  SELECT feature, list_sort(list(DISTINCT v)) AS domain
  FROM vals WHERE v IS NOT NULL GROUP BY feature HAVING count(DISTINCT v) <= 100
)
SELECT s.feature, s.kind, s.present / (SELECT total FROM n) AS presence_fraction,
       s.present = (SELECT total FROM n) AS required,
       CAST(s.mn AS BIGINT) AS min_count, CAST(s.mx AS BIGINT) AS max_count,
       (s.mn = 1 AND s.mx = 1) AS single_valued, d.domain
FROM stats s LEFT JOIN doms d ON s.feature = d.feature
