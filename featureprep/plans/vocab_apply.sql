-- Evaluation title tokens replaced by saved ids, -1 when unknown.
WITH vocab AS (
  SELECT DISTINCT token, id FROM saved_vocabulary WHERE feature = 'title_tokens'
), rows AS (
  SELECT row_number() OVER () AS rk, example_id, ingested_at, title_tokens FROM eval_examples
), tokens AS (
  SELECT rk, unnest(title_tokens) AS token, unnest(range(len(title_tokens))) AS pos FROM rows
)
SELECT r.example_id, r.ingested_at,
       CASE WHEN r.title_tokens IS NULL THEN NULL
            WHEN len(r.title_tokens) = 0 THEN CAST([] AS BIGINT[])
            ELSE (SELECT list(coalesce(v.id, -1) ORDER BY t.pos)
                  FROM tokens t LEFT JOIN vocab v ON t.token = v.token WHERE t.rk = r.rk) END
       AS title_ids
FROM rows r
