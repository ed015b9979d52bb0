-- The fixed-weight residual block and head over every distinct labeled
-- vector: a = relu(x K0 + b0), s = x + relu(a K1 + b1), block = layer norm
-- of s, p = sigmoid(block K2 + b2); null for invalid vectors.
WITH vec AS (
  SELECT row_id, any_value(features) AS x, any_value(label) AS y, any_value(weight) AS wt,
         any_value(source) AS source
  FROM labeled_vectors GROUP BY row_id
), valid AS (
  SELECT row_id, x FROM vec
  WHERE len(x) = 16 AND NOT list_bool_or(list_transform(x, lambda t: t IS NULL OR isnan(t)))
), rw AS (
  SELECT model_id,
    max(CASE WHEN layer = 0 AND param = 'kernel' THEN "values" END) AS rk0,
    max(CASE WHEN layer = 0 AND param = 'bias' THEN "values" END) AS rb0,
    max(CASE WHEN layer = 1 AND param = 'kernel' THEN "values" END) AS rk1,
    max(CASE WHEN layer = 1 AND param = 'bias' THEN "values" END) AS rb1,
    max(CASE WHEN layer = 1 AND param = 'ln_gamma' THEN "values" END) AS rg,
    max(CASE WHEN layer = 1 AND param = 'ln_beta' THEN "values" END) AS rbe,
    max(CASE WHEN layer = 2 AND param = 'kernel' THEN "values" END) AS rk2,
    max(CASE WHEN layer = 2 AND param = 'bias' THEN "values" END) AS rb2
  FROM model_weights WHERE model_id = 'resnet_a' GROUP BY model_id
), r0 AS (
  SELECT v.row_id, v.x, rw.*,
         list_transform(range(len(rb0)), lambda c: greatest(list_sum(list_transform(range(len(v.x)),
           lambda r: v.x[r + 1] * rk0[r * len(rb0) + c + 1])) + rb0[c + 1], 0.0)) AS a
  FROM valid v, rw
), r1 AS (
  SELECT *, list_transform(range(len(rb1)), lambda c: x[c + 1] + greatest(list_sum(list_transform(
           range(len(a)), lambda r: a[r + 1] * rk1[r * len(rb1) + c + 1])) + rb1[c + 1], 0.0)) AS s
  FROM r0
), r2 AS (
  SELECT *, list_avg(s) AS mu FROM r1
), r3 AS (
  SELECT *, list_avg(list_transform(s, lambda t: (t - mu) * (t - mu))) AS var FROM r2
), r4 AS (
  SELECT row_id, model_id, rk2, rb2,
         list_transform(range(len(s)), lambda c: rg[c + 1] * (s[c + 1] - mu) / sqrt(var + 0.001) + rbe[c + 1]) AS block
  FROM r3
), rscored AS (
  SELECT row_id, model_id, block,
         1.0 / (1.0 + exp(-(list_sum(list_transform(range(len(block)), lambda r: block[r + 1] * rk2[r + 1])) + rb2[1]))) AS p
  FROM r4
)
SELECT row_id, block, p FROM rscored
UNION ALL
SELECT row_id, CAST(NULL AS DOUBLE[]) AS block, CAST(NULL AS DOUBLE) AS p
FROM vec WHERE row_id NOT IN (SELECT row_id FROM valid)
