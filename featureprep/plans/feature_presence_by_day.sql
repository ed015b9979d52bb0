-- Rows per event day and feature, and how many carry the feature.
WITH t AS (SELECT CAST(logged_at AS DATE) AS day, * FROM train_examples), long AS (
  SELECT day, 'query_tokens' AS feature, query_tokens IS NOT NULL AS present FROM t
  UNION ALL SELECT day, 'title_tokens', title_tokens IS NOT NULL FROM t
  UNION ALL SELECT day, 'category', category IS NOT NULL FROM t
  UNION ALL SELECT day, 'tag_ids', tag_ids IS NOT NULL FROM t
  UNION ALL SELECT day, 'label', label IS NOT NULL FROM t
  UNION ALL SELECT day, 'dense', dense IS NOT NULL FROM t
  UNION ALL SELECT day, 'weight', weight IS NOT NULL FROM t
)
SELECT day, feature, count(*) AS n_rows, count(*) FILTER (WHERE present) AS n_present
FROM long GROUP BY day, feature
