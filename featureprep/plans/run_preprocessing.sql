-- Per split and feature: rows, token occurrences and occurrences outside the
-- training vocabulary (count >= 3, top 10,000).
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
), occ AS (
  SELECT 'train' AS split, * FROM tok
  UNION ALL SELECT 'eval', 'query_tokens', unnest(query_tokens) FROM eval_examples
  UNION ALL SELECT 'eval', 'title_tokens', unnest(title_tokens) FROM eval_examples
  UNION ALL SELECT 'eval', 'category', unnest(category) FROM eval_examples
  UNION ALL SELECT 'eval', 'tag_ids', CAST(unnest(tag_ids) AS VARCHAR) FROM eval_examples
), per AS (
  SELECT o.split, o.feature, count(*) AS n_tokens, count(*) FILTER (WHERE v.token IS NULL) AS n_oov
  FROM occ o LEFT JOIN vocab v ON o.feature = v.feature AND o.token = v.token
  GROUP BY o.split, o.feature
), grid AS (
  SELECT s.split, f.feature, s.n_rows
  FROM (SELECT 'train' AS split, count(*) AS n_rows FROM train_examples
        UNION ALL SELECT 'eval', count(*) FROM eval_examples) s,
       (SELECT unnest(['query_tokens', 'title_tokens', 'category', 'tag_ids']) AS feature) f
)
SELECT g.split, g.feature, g.n_rows, coalesce(p.n_tokens, 0) AS n_tokens, coalesce(p.n_oov, 0) AS n_oov
FROM grid g LEFT JOIN per p ON g.split = p.split AND g.feature = p.feature
