-- Latest delivery of each example id, ordered by arrival (ingested_at, then
-- example_id), in batches of 32 with the example ids in position order.
WITH latest AS (
  SELECT example_id, max(ingested_at) AS ingested_at FROM train_examples GROUP BY example_id
), p AS (
  SELECT example_id, row_number() OVER (ORDER BY ingested_at, example_id) - 1 AS pos FROM latest
)
SELECT CAST(pos // 32 AS BIGINT) AS batch_id, count(*) AS n_rows,
       list(example_id ORDER BY pos) AS example_ids
FROM p GROUP BY pos // 32
