-- Fresh rollup rows of stored minutes that got readings after the table's newest arrival.
WITH cut AS (SELECT max(TS_RECV) AS c FROM minute_rollups),
late AS (
  SELECT DISTINCT sensor_id, floor(TS / 60) * 60 AS ts FROM readings, cut
  WHERE TS IS NOT NULL AND TS_RECV > cut.c
),
keys AS (
  SELECT l.* FROM late l WHERE EXISTS (
    SELECT 1 FROM minute_rollups m WHERE m.sensor_id = l.sensor_id AND CAST(m.ts AS DOUBLE) = l.ts)
)
SELECT r.* FROM (${rollup}) r JOIN keys k ON r.sensor_id = k.sensor_id AND r.ts = k.ts
