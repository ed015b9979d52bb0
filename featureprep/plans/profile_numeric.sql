-- Numeric statistics over all values of all rows; NaNs counted apart.
WITH v AS (
  SELECT 'tag_ids' AS feature, CAST(unnest(tag_ids) AS DOUBLE) AS value FROM train_examples
  UNION ALL SELECT 'label', CAST(label AS DOUBLE) FROM train_examples
  UNION ALL SELECT 'dense', CAST(unnest(dense) AS DOUBLE) FROM train_examples
  UNION ALL SELECT 'weight', CAST(weight AS DOUBLE) FROM train_examples
)
SELECT feature,
       count(*) FILTER (WHERE NOT isnan(value)) AS n_values,
       count(*) FILTER (WHERE isnan(value)) AS n_nan,
       count(*) FILTER (WHERE value = 0) AS n_zeros,
       avg(value) FILTER (WHERE NOT isnan(value)) AS mean,
       stddev_pop(value) FILTER (WHERE NOT isnan(value)) AS std,
       min(value) FILTER (WHERE NOT isnan(value)) AS min,
       quantile_disc(value, 0.5) FILTER (WHERE NOT isnan(value)) AS median,
       max(value) FILTER (WHERE NOT isnan(value)) AS max
FROM v WHERE value IS NOT NULL GROUP BY feature
