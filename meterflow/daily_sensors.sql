-- Distinct sensors reporting on each UTC day.
SELECT CAST(to_timestamp(floor(TS / 86400) * 86400) AT TIME ZONE 'UTC' AS DATE) AS day,
       count(DISTINCT sensor_id) AS sensors
FROM readings WHERE TS IS NOT NULL GROUP BY 1
