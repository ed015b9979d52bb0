-- Share of valid training token occurrences covered by the top k tokens of
-- each feature, for k in 10, 100, 1,000, 10,000 and 100,000.
WITH tok AS (
  SELECT 'query_tokens' AS feature, unnest(query_tokens) AS token FROM train_examples
  UNION ALL SELECT 'title_tokens', unnest(title_tokens) FROM train_examples
  UNION ALL SELECT 'category', unnest(category) FROM train_examples
  UNION ALL SELECT 'tag_ids', CAST(unnest(tag_ids) AS VARCHAR) FROM train_examples
), counts AS (
  SELECT feature, token, count(*) AS f FROM tok
  WHERE token <> '' AND strpos(token, chr(10)) = 0 AND strpos(token, chr(13)) = 0
  GROUP BY feature, token
), ranked AS (
  SELECT feature, f, row_number() OVER (PARTITION BY feature ORDER BY f DESC, token DESC) AS r
  FROM counts
), totals AS (SELECT feature, sum(f) AS total, count(*) AS size FROM counts GROUP BY feature),
ladder AS (SELECT CAST(unnest([10, 100, 1000, 10000, 100000]) AS BIGINT) AS k)
SELECT t.feature, l.k, CAST(least(l.k, t.size) AS BIGINT) AS kept,
       CAST((SELECT sum(f) FROM ranked r WHERE r.feature = t.feature AND r.r <= l.k) AS BIGINT) AS covered,
       CAST(t.total AS BIGINT) AS total,
       (SELECT sum(f) FROM ranked r WHERE r.feature = t.feature AND r.r <= l.k) / t.total AS coverage
FROM totals t, ladder l
