-- Per reading sensor: newest stored minute, newest reading minute, minutes still to roll up.
WITH s AS (
  SELECT sensor_id, floor(min(TS) / 60) * 60 AS oldest_bucket, floor(max(TS) / 60) * 60 AS newest_bucket
  FROM readings WHERE TS IS NOT NULL GROUP BY 1
), t AS (SELECT sensor_id, max(CAST(ts AS DOUBLE)) AS rolled_up_to FROM minute_rollups GROUP BY 1)
SELECT s.sensor_id, t.rolled_up_to, s.newest_bucket,
       CAST(CASE WHEN t.rolled_up_to IS NULL THEN (s.newest_bucket - s.oldest_bucket) / 60 + 1
                 ELSE greatest((s.newest_bucket - t.rolled_up_to) / 60, 0) END AS BIGINT) AS buckets_behind
FROM s LEFT JOIN t USING (sensor_id)
