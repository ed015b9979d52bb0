-- Ten equal-width buckets per numeric feature, empty buckets included.
WITH v AS (
  SELECT 'tag_ids' AS feature, CAST(unnest(tag_ids) AS DOUBLE) AS value FROM train_examples
  UNION ALL SELECT 'label', CAST(label AS DOUBLE) FROM train_examples
  UNION ALL SELECT 'dense', CAST(unnest(dense) AS DOUBLE) FROM train_examples
  UNION ALL SELECT 'weight', CAST(weight AS DOUBLE) FROM train_examples
), clean AS (SELECT * FROM v WHERE value IS NOT NULL AND NOT isnan(value)),
b AS (SELECT feature, min(value) AS lo, max(value) AS hi FROM clean GROUP BY feature),
c AS (
  SELECT feature,
         CAST(CASE WHEN hi = lo THEN 0 ELSE least(floor(10 * (value - lo) / (hi - lo)), 9) END AS INTEGER) AS bucket,
         count(*) AS cnt
  FROM clean JOIN b USING (feature) GROUP BY ALL
), g AS (SELECT feature, lo, hi, CAST(unnest(range(10)) AS INTEGER) AS bucket FROM b)
SELECT g.feature, g.bucket,
       CASE WHEN hi = lo THEN lo ELSE lo + g.bucket * (hi - lo) / 10 END AS low,
       CASE WHEN hi = lo THEN lo ELSE lo + (g.bucket + 1) * (hi - lo) / 10 END AS high,
       coalesce(c.cnt, 0) AS count
FROM g LEFT JOIN c ON g.feature = c.feature AND g.bucket = c.bucket
