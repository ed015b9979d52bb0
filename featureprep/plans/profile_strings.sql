-- String feature values: count, exact distinct, empties, UTF-8 byte lengths.
WITH v AS (
  SELECT 'query_tokens' AS feature, unnest(query_tokens) AS value FROM train_examples
  UNION ALL SELECT 'title_tokens', unnest(title_tokens) FROM train_examples
  UNION ALL SELECT 'category', unnest(category) FROM train_examples
)
SELECT feature, count(*) AS n_values, count(DISTINCT value) AS n_distinct,
       count(*) FILTER (WHERE value = '') AS n_empty,
       avg(octet_length(encode(value))) AS mean_bytes,
       CAST(max(octet_length(encode(value))) AS BIGINT) AS max_bytes
FROM v WHERE value IS NOT NULL GROUP BY feature
