-- Fresh top-5,000 title vocabulary against the saved one: kept, added, dropped.
WITH counts AS (
  SELECT token, count(*) AS f
  FROM (SELECT unnest(title_tokens) AS token FROM train_examples)
  WHERE token <> '' AND strpos(token, chr(10)) = 0 AND strpos(token, chr(13)) = 0
  GROUP BY token
), fresh AS (
  SELECT token, CAST(row_number() OVER (ORDER BY f DESC, token DESC) - 1 AS BIGINT) AS new_id
  FROM counts QUALIFY new_id < 5000
), saved AS (
  SELECT DISTINCT token, id AS saved_id FROM saved_vocabulary WHERE feature = 'title_tokens'
)
SELECT coalesce(s.token, n.token) AS token, s.saved_id, n.new_id,
       CASE WHEN s.token IS NOT NULL AND n.token IS NOT NULL THEN 'kept'
            WHEN n.token IS NOT NULL THEN 'added' ELSE 'dropped' END AS status
FROM saved s FULL OUTER JOIN fresh n ON s.token = n.token
