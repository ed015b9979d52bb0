-- Per user: evaluation rows, title tokens, and tokens in the training title
-- vocabulary (count >= 2, top 1,000).
WITH counts AS (
  SELECT token, count(*) AS f
  FROM (SELECT unnest(title_tokens) AS token FROM train_examples)
  WHERE token <> '' AND strpos(token, chr(10)) = 0 AND strpos(token, chr(13)) = 0
  GROUP BY token HAVING count(*) >= 2
), vocab AS (
  SELECT token FROM counts QUALIFY row_number() OVER (ORDER BY f DESC, token DESC) <= 1000
), per_user AS (
  SELECT user_id, count(*) AS n_rows, CAST(coalesce(sum(len(title_tokens)), 0) AS BIGINT) AS n_tokens
  FROM eval_examples GROUP BY user_id
), covered AS (
  SELECT x.user_id, count(*) AS n_covered
  FROM (SELECT user_id, unnest(title_tokens) AS token FROM eval_examples) x
  JOIN vocab v ON x.token = v.token GROUP BY x.user_id
)
SELECT p.user_id, p.n_rows, p.n_tokens, coalesce(c.n_covered, 0) AS n_covered
FROM per_user p LEFT JOIN covered c ON p.user_id IS NOT DISTINCT FROM c.user_id
