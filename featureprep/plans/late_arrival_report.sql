-- Per arrival day: rows, rows over an hour late, worst delay, rows over a day late.
WITH t AS (
  SELECT CAST(ingested_at AS DATE) AS day,
         (epoch_us(ingested_at) - epoch_us(logged_at)) / 1e6 AS delay
  FROM train_examples WHERE logged_at IS NOT NULL
)
SELECT day, count(*) AS n_rows, count(*) FILTER (WHERE delay > 3600) AS n_late,
       max(delay) AS max_delay_seconds, count(*) FILTER (WHERE delay > 86400) AS n_late_over_day
FROM t GROUP BY day
