-- The stored table plus new rollup rows of keys it does not hold yet.
WITH fresh AS (SELECT * FROM (${rollup}) r WHERE ts >= ${lo} AND ts < ${hi})
SELECT * FROM (${stored}) s
UNION ALL
SELECT * FROM fresh f
WHERE NOT EXISTS (SELECT 1 FROM minute_rollups m WHERE m.sensor_id = f.sensor_id AND CAST(m.ts AS DOUBLE) = f.ts)
