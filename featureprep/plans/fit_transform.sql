-- The four training vocabularies (count >= 3, top 10,000; integers as decimal strings).
WITH tok AS (
  SELECT 'query_tokens' AS feature, unnest(query_tokens) AS token FROM train_examples
  UNION ALL SELECT 'title_tokens', unnest(title_tokens) FROM train_examples
  UNION ALL SELECT 'category', unnest(category) FROM train_examples
  UNION ALL SELECT 'tag_ids', CAST(unnest(tag_ids) AS VARCHAR) FROM train_examples
), counts AS (
  SELECT feature, token, count(*) AS frequency FROM tok
  WHERE token <> '' AND strpos(token, chr(10)) = 0 AND strpos(token, chr(13)) = 0
  GROUP BY feature, token HAVING count(*) >= 3
)
SELECT feature, token, frequency,
       CAST(row_number() OVER (PARTITION BY feature ORDER BY frequency DESC, token DESC) - 1 AS BIGINT) AS id
FROM counts QUALIFY id < 10000
