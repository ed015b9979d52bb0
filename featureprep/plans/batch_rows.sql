-- Batches of 32 rows in arrival order with the example ids in position order.
WITH p AS (
  SELECT example_id,
         row_number() OVER (ORDER BY ingested_at, example_id, user_id NULLS FIRST, logged_at NULLS FIRST,
                            query_tokens NULLS FIRST, title_tokens NULLS FIRST, category NULLS FIRST,
                            tag_ids NULLS FIRST, dense NULLS FIRST, label NULLS FIRST, weight NULLS FIRST) - 1 AS pos
  FROM train_examples
)
SELECT CAST(pos // 32 AS BIGINT) AS batch_id, count(*) AS n_rows, list(example_id ORDER BY pos) AS example_ids
FROM p GROUP BY pos // 32
