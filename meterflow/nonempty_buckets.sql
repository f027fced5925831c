-- Sensor minutes holding at least one reading, with their row count.
SELECT sensor_id, floor(TS / 60) * 60 AS ts, count(*) AS rows
FROM readings WHERE TS IS NOT NULL
GROUP BY 1, 2
