-- Evaluation rows: the four token features replaced by ids of the vocabularies fitted on
-- the training split (count >= 3, top 10,000); unknown tokens get the vocabulary size.
WITH tok AS (
  SELECT 'query_tokens' AS feature, unnest(query_tokens) AS token FROM train_examples
  UNION ALL SELECT 'title_tokens', unnest(title_tokens) FROM train_examples
  UNION ALL SELECT 'category', unnest(category) FROM train_examples
  UNION ALL SELECT 'tag_ids', CAST(unnest(tag_ids) AS VARCHAR) FROM train_examples
), counts AS (
  SELECT feature, token, count(*) AS f FROM tok
  WHERE token <> '' AND strpos(token, chr(10)) = 0 AND strpos(token, chr(13)) = 0
  GROUP BY feature, token HAVING count(*) >= 3
), vocab AS (
  SELECT feature, token, CAST(row_number() OVER (PARTITION BY feature ORDER BY f DESC, token DESC) - 1 AS BIGINT) AS id
  FROM counts QUALIFY id < 10000
), maps AS (
  SELECT
    (SELECT map_from_entries(list(struct_pack(k := token, v := id))) FROM vocab WHERE feature = 'query_tokens') AS mq,
    (SELECT map_from_entries(list(struct_pack(k := token, v := id))) FROM vocab WHERE feature = 'title_tokens') AS mt,
    (SELECT map_from_entries(list(struct_pack(k := token, v := id))) FROM vocab WHERE feature = 'category') AS mc,
    (SELECT map_from_entries(list(struct_pack(k := token, v := id))) FROM vocab WHERE feature = 'tag_ids') AS mg,
    (SELECT count(*) FROM vocab WHERE feature = 'query_tokens') AS sq,
    (SELECT count(*) FROM vocab WHERE feature = 'title_tokens') AS st,
    (SELECT count(*) FROM vocab WHERE feature = 'category') AS sc,
    (SELECT count(*) FROM vocab WHERE feature = 'tag_ids') AS sg
)
SELECT x.example_id, x.user_id, x.logged_at, x.ingested_at,
       list_transform(x.query_tokens, lambda t: coalesce(maps.mq[t], maps.sq)) AS query_tokens,
       list_transform(x.title_tokens, lambda t: coalesce(maps.mt[t], maps.st)) AS title_tokens,
       list_transform(x.category, lambda t: coalesce(maps.mc[t], maps.sc)) AS category,
       list_transform(x.tag_ids, lambda t: coalesce(maps.mg[CAST(t AS VARCHAR)], maps.sg)) AS tag_ids,
       x.dense, x.label, x.weight
FROM eval_examples x, maps
