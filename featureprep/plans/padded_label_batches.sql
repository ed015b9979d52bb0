-- Labeled training rows in arrival order, batches of 32: query-token ids
-- (training vocabulary, count >= 3, top 10,000, unknown -> vocabulary size)
-- right-padded with 0 to the batch's longest list, labels and weights.
WITH counts AS (
  SELECT token, count(*) AS f
  FROM (SELECT unnest(query_tokens) AS token FROM train_examples)
  WHERE token <> '' AND strpos(token, chr(10)) = 0 AND strpos(token, chr(13)) = 0
  GROUP BY token HAVING count(*) >= 3
), vocab AS (
  SELECT token, CAST(row_number() OVER (ORDER BY f DESC, token DESC) - 1 AS BIGINT) AS id
  FROM counts QUALIFY id < 10000
), m AS (
  SELECT map_from_entries(list(struct_pack(k := token, v := id))) AS mp, count(*) AS size FROM vocab
), rows AS (
  SELECT row_number() OVER (ORDER BY ingested_at, example_id, user_id NULLS FIRST, logged_at NULLS FIRST,
                            query_tokens NULLS FIRST, title_tokens NULLS FIRST, category NULLS FIRST,
                            tag_ids NULLS FIRST, dense NULLS FIRST, label NULLS FIRST,
                            weight NULLS FIRST) - 1 AS pos,
         list_transform(coalesce(query_tokens, CAST([] AS VARCHAR[])),
                        lambda t: coalesce(m.mp[t], m.size)) AS ids,
         label, coalesce(weight, CAST(1.0 AS FLOAT)) AS weight
  FROM train_examples, m WHERE label IS NOT NULL
), b AS (
  SELECT *, pos // 32 AS batch_id, max(len(ids)) OVER (PARTITION BY pos // 32) AS width FROM rows
)
SELECT CAST(batch_id AS BIGINT) AS batch_id,
       list(list_concat(ids, list_transform(range(width - len(ids)), lambda x: CAST(0 AS BIGINT)))
            ORDER BY pos) AS ids,
       list(label ORDER BY pos) AS labels,
       list(weight ORDER BY pos) AS weights
FROM b GROUP BY batch_id
