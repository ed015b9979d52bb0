-- Loss, accuracy and positive rate of each fixed-weight model per exact source.
WITH vec AS (
  SELECT row_id, any_value(features) AS x, any_value(label) AS y, any_value(weight) AS wt,
         any_value(source) AS source
  FROM labeled_vectors GROUP BY row_id
), w AS (
  SELECT model_id,
    max(CASE WHEN layer = 0 AND param = 'kernel' THEN "values" END) AS k0,
    max(CASE WHEN layer = 0 AND param = 'bias' THEN "values" END) AS b0,
    max(CASE WHEN layer = 0 AND param = 'bn_gamma' THEN "values" END) AS g0,
    max(CASE WHEN layer = 0 AND param = 'bn_beta' THEN "values" END) AS e0,
    max(CASE WHEN layer = 0 AND param = 'bn_moving_mean' THEN "values" END) AS m0,
    max(CASE WHEN layer = 0 AND param = 'bn_moving_variance' THEN "values" END) AS v0,
    max(CASE WHEN layer = 0 AND param = 'ln_gamma' THEN "values" END) AS lg0,
    max(CASE WHEN layer = 0 AND param = 'ln_beta' THEN "values" END) AS lb0,
    max(CASE WHEN layer = 1 AND param = 'kernel' THEN "values" END) AS k1,
    max(CASE WHEN layer = 1 AND param = 'bias' THEN "values" END) AS b1,
    max(CASE WHEN layer = 1 AND param = 'bn_gamma' THEN "values" END) AS g1,
    max(CASE WHEN layer = 1 AND param = 'bn_beta' THEN "values" END) AS e1,
    max(CASE WHEN layer = 1 AND param = 'bn_moving_mean' THEN "values" END) AS m1,
    max(CASE WHEN layer = 1 AND param = 'bn_moving_variance' THEN "values" END) AS v1,
    max(CASE WHEN layer = 1 AND param = 'ln_gamma' THEN "values" END) AS lg1,
    max(CASE WHEN layer = 1 AND param = 'ln_beta' THEN "values" END) AS lb1,
    max(CASE WHEN layer = 2 AND param = 'kernel' THEN "values" END) AS k2,
    max(CASE WHEN layer = 2 AND param = 'bias' THEN "values" END) AS b2
  FROM model_weights WHERE model_id IN ('dense_plain', 'dense_norm') GROUP BY model_id
), valid AS (
  SELECT row_id, x FROM vec
  WHERE len(x) = 16 AND NOT list_bool_or(list_transform(x, lambda t: t IS NULL OR isnan(t)))
), start AS (
  SELECT v.row_id, v.x AS h, w.* FROM valid v, w
), l0 AS (
  SELECT * REPLACE (list_transform(range(len(b0)), lambda c: greatest(list_sum(list_transform(
           range(len(h)), lambda r: h[r + 1] * k0[r * len(b0) + c + 1])) + b0[c + 1], 0.0)) AS h)
  FROM start
), bn0 AS (
  SELECT * REPLACE (CASE WHEN g0 IS NULL THEN h ELSE list_transform(range(len(h)), lambda c:
           g0[c + 1] * (h[c + 1] - m0[c + 1]) / sqrt(v0[c + 1] + 0.001) + e0[c + 1]) END AS h)
  FROM l0
), mu0 AS (
  SELECT *, list_avg(h) AS mu FROM bn0
), ln0 AS (
  SELECT * EXCLUDE (mu, var) REPLACE (CASE WHEN lg0 IS NULL THEN h ELSE list_transform(range(len(h)),
           lambda c: lg0[c + 1] * (h[c + 1] - mu) / sqrt(var + 0.001) + lb0[c + 1]) END AS h)
  FROM (SELECT *, list_avg(list_transform(h, lambda t: (t - mu) * (t - mu))) AS var FROM mu0)
), l1 AS (
  SELECT * REPLACE (list_transform(range(len(b1)), lambda c: greatest(list_sum(list_transform(
           range(len(h)), lambda r: h[r + 1] * k1[r * len(b1) + c + 1])) + b1[c + 1], 0.0)) AS h)
  FROM ln0
), bn1 AS (
  SELECT * REPLACE (CASE WHEN g1 IS NULL THEN h ELSE list_transform(range(len(h)), lambda c:
           g1[c + 1] * (h[c + 1] - m1[c + 1]) / sqrt(v1[c + 1] + 0.001) + e1[c + 1]) END AS h)
  FROM l1
), mu1 AS (
  SELECT *, list_avg(h) AS mu FROM bn1
), ln1 AS (
  SELECT * EXCLUDE (mu, var) REPLACE (CASE WHEN lg1 IS NULL THEN h ELSE list_transform(range(len(h)),
           lambda c: lg1[c + 1] * (h[c + 1] - mu) / sqrt(var + 0.001) + lb1[c + 1]) END AS h)
  FROM (SELECT *, list_avg(list_transform(h, lambda t: (t - mu) * (t - mu))) AS var FROM mu1)
), scored AS (
  SELECT row_id, model_id,
         1.0 / (1.0 + exp(-(list_sum(list_transform(range(len(h)), lambda r: h[r + 1] * k2[r + 1])) + b2[1]))) AS p
  FROM ln1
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
), all_scores AS (
  SELECT row_id, model_id, p FROM scored
  UNION ALL SELECT row_id, model_id, p FROM rscored
), rows AS (
  SELECT s.model_id, v.y, coalesce(v.wt, 1.0) AS wt, v.source,
         -(v.y * ln(least(greatest(s.p, 1e-7), 1 - 1e-7))
           + (1 - v.y) * ln(1 - least(greatest(s.p, 1e-7), 1 - 1e-7))) AS loss,
         CASE WHEN (s.p > 0.5) = (v.y = 1.0) THEN 1.0 ELSE 0.0 END AS correct
  FROM all_scores s JOIN vec v ON s.row_id = v.row_id
  WHERE s.p IS NOT NULL AND v.y IS NOT NULL
)
SELECT model_id, source, count(*) AS n_rows, avg(loss) AS loss, avg(correct) AS accuracy,
       avg(CASE WHEN y = 1.0 THEN 1.0 ELSE 0.0 END) AS positive_rate
FROM rows GROUP BY model_id, source
