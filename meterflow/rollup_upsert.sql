-- The stored table with every recomputed key replaced by its new row.
WITH fresh AS (SELECT * FROM (${rollup}) r WHERE ts >= ${lo} AND ts < ${hi})
SELECT * FROM fresh
UNION ALL
SELECT * FROM (${stored}) s
WHERE NOT EXISTS (SELECT 1 FROM fresh f WHERE f.sensor_id = s.sensor_id AND f.ts = s.ts)
