-- Title tokens right-padded with empty strings to the longest list of the batch.
WITH p AS (
  SELECT example_id, coalesce(title_tokens, CAST([] AS VARCHAR[])) AS toks,
         row_number() OVER (ORDER BY ingested_at, example_id, user_id NULLS FIRST, logged_at NULLS FIRST,
                            query_tokens NULLS FIRST, title_tokens NULLS FIRST, category NULLS FIRST,
                            tag_ids NULLS FIRST, dense NULLS FIRST, label NULLS FIRST, weight NULLS FIRST) - 1 AS pos
  FROM train_examples
), w AS (SELECT *, CAST(pos // 32 AS BIGINT) AS batch_id, max(len(toks)) OVER (PARTITION BY pos // 32) AS width FROM p)
SELECT batch_id, CAST(pos AS BIGINT) AS position, example_id,
       list_concat(toks, list_transform(range(width - len(toks)), lambda x: '')) AS padded,
       CAST(width AS INTEGER) AS width
FROM w
