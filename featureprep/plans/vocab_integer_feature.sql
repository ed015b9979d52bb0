-- Integer tag vocabulary ranked by count, then decimal spelling descending.
WITH counts AS (
  SELECT tag, count(*) AS frequency
  FROM (SELECT unnest(tag_ids) AS tag FROM train_examples)
  WHERE tag IS NOT NULL
  GROUP BY tag
)
SELECT tag, frequency,
       CAST(row_number() OVER (ORDER BY frequency DESC, CAST(tag AS VARCHAR) DESC) - 1 AS BIGINT) AS id
FROM counts WHERE frequency >= 2
