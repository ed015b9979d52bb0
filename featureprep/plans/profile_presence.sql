-- Presence and values per row of each training feature.
WITH t AS (SELECT * FROM train_examples), long AS (
  SELECT 'query_tokens' AS feature, 'bytes' AS kind, CAST(len(query_tokens) AS BIGINT) AS n FROM t
  UNION ALL SELECT 'title_tokens', 'bytes', len(title_tokens) FROM t
  UNION ALL SELECT 'category', 'bytes', len(category) FROM t
  UNION ALL SELECT 'tag_ids', 'int', len(tag_ids) FROM t
  UNION ALL SELECT 'label', 'int', CASE WHEN label IS NULL THEN NULL ELSE 1 END FROM t
  UNION ALL SELECT 'dense', 'float', len(dense) FROM t
  UNION ALL SELECT 'weight', 'float', CASE WHEN weight IS NULL THEN NULL ELSE 1 END FROM t
)
SELECT feature, kind, count(n) AS n_present, count(*) - count(n) AS n_missing,
       min(n) AS min_count, max(n) AS max_count, avg(n) AS mean_count,
       CAST(coalesce(sum(n), 0) AS BIGINT) AS total_values
FROM long GROUP BY feature, kind
