-- The 20 most frequent values per string feature, ties by bytes descending.
WITH v AS (
  SELECT 'query_tokens' AS feature, unnest(query_tokens) AS value FROM train_examples
  UNION ALL SELECT 'title_tokens', unnest(title_tokens) FROM train_examples
  UNION ALL SELECT 'category', unnest(category) FROM train_examples
), c AS (SELECT feature, value, count(*) AS count FROM v WHERE value IS NOT NULL GROUP BY ALL)
SELECT feature, CAST(row_number() OVER (PARTITION BY feature ORDER BY count DESC, value DESC) AS INTEGER) AS rank,
       value, count
FROM c QUALIFY rank <= 20
