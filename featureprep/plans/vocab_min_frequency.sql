-- Query-token vocabulary keeping tokens counted at least 5 times.
WITH counts AS (
  SELECT token, count(*) AS frequency
  FROM (SELECT unnest(query_tokens) AS token FROM train_examples)
  WHERE token <> '' AND strpos(token, chr(10)) = 0 AND strpos(token, chr(13)) = 0
  GROUP BY token
)
SELECT token, frequency,
       CAST(row_number() OVER (ORDER BY frequency DESC, token DESC) - 1 AS BIGINT) AS id
FROM counts WHERE frequency >= 5
