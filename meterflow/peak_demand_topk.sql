-- Per sensor and UTC day, the three minutes with the highest mean real power.
WITH m AS (
  SELECT sensor_id, floor(TS / 60) * 60 AS ts, avg(W) AS W FROM readings WHERE TS IS NOT NULL GROUP BY 1, 2
), r AS (
  SELECT sensor_id, CAST(to_timestamp(floor(ts / 86400) * 86400) AT TIME ZONE 'UTC' AS DATE) AS day, ts, W,
         row_number() OVER (PARTITION BY sensor_id, floor(ts / 86400) ORDER BY W DESC, ts) AS rank
  FROM m WHERE W IS NOT NULL
)
SELECT sensor_id, day, CAST(rank AS INTEGER) AS rank, ts, W FROM r WHERE rank <= 3
