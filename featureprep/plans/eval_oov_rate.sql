-- Evaluation token occurrences outside each feature's training vocabulary
-- (count >= 3, top 10,000; integers as decimal strings).
WITH tok AS (
  SELECT 'query_tokens' AS feature, unnest(query_tokens) AS token FROM train_examples
  UNION ALL SELECT 'title_tokens', unnest(title_tokens) FROM train_examples
  UNION ALL SELECT 'category', unnest(category) FROM train_examples
  UNION ALL SELECT 'tag_ids', CAST(unnest(tag_ids) AS VARCHAR) FROM train_examples
), counts AS (
  SELECT feature, token, count(*) AS f FROM tok
  WHERE token <> '' AND strpos(token, chr(10)) = 0 AND strpos(token, chr(13)) = 0
  GROUP BY feature, token HAVING count(*) >= 3
), vocab AS (
  SELECT feature, token FROM counts
  QUALIFY row_number() OVER (PARTITION BY feature ORDER BY f DESC, token DESC) <= 10000
), etok AS (
  SELECT 'query_tokens' AS feature, unnest(query_tokens) AS token FROM eval_examples
  UNION ALL SELECT 'title_tokens', unnest(title_tokens) FROM eval_examples
  UNION ALL SELECT 'category', unnest(category) FROM eval_examples
  UNION ALL SELECT 'tag_ids', CAST(unnest(tag_ids) AS VARCHAR) FROM eval_examples
), per AS (
  SELECT e.feature, count(*) AS n_tokens, count(*) FILTER (WHERE v.token IS NULL) AS n_oov
  FROM etok e LEFT JOIN vocab v ON e.feature = v.feature AND e.token = v.token GROUP BY e.feature
), feats AS (SELECT unnest(['query_tokens', 'title_tokens', 'category', 'tag_ids']) AS feature)
SELECT f.feature, coalesce(p.n_tokens, 0) AS n_tokens, coalesce(p.n_oov, 0) AS n_oov,
       CASE WHEN coalesce(p.n_tokens, 0) > 0 THEN p.n_oov / p.n_tokens END AS oov_rate
FROM feats f LEFT JOIN per p ON f.feature = p.feature
