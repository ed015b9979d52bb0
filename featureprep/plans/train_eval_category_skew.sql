-- Category value shares per split and their difference.
WITH tr AS (SELECT unnest(category) AS value FROM train_examples),
ev AS (SELECT unnest(category) AS value FROM eval_examples),
tc AS (SELECT value, count(*) AS c FROM tr GROUP BY value),
ec AS (SELECT value, count(*) AS c FROM ev GROUP BY value),
j AS (
  SELECT coalesce(tc.value, ec.value) AS value, coalesce(tc.c, 0) AS train_count, coalesce(ec.c, 0) AS eval_count
  FROM tc FULL OUTER JOIN ec ON tc.value = ec.value
)
SELECT value, train_count, eval_count,
       train_count / (SELECT count(*) FROM tr) AS train_share,
       eval_count / (SELECT count(*) FROM ev) AS eval_share,
       eval_count / (SELECT count(*) FROM ev) - train_count / (SELECT count(*) FROM tr) AS diff
FROM j
