-- Per-user row, example, label and positive counts with the logged-time range.
SELECT user_id, count(*) AS n_rows, count(DISTINCT example_id) AS n_examples,
       count(label) AS n_labeled, count(*) FILTER (WHERE label = 1) AS n_positive,
       min(logged_at) AS first_logged, max(logged_at) AS last_logged
FROM train_examples GROUP BY user_id
