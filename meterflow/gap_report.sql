-- Runs of empty minutes between non-empty minutes of each sensor.
WITH b AS (SELECT DISTINCT sensor_id, floor(TS / 60) * 60 AS b FROM readings WHERE TS IS NOT NULL),
n AS (SELECT sensor_id, b, lead(b) OVER (PARTITION BY sensor_id ORDER BY b) AS nb FROM b)
SELECT sensor_id, b + 60 AS gap_start, nb AS gap_end, CAST((nb - b) / 60 - 1 AS BIGINT) AS missing_minutes
FROM n WHERE nb - b > 60
