-- Per sensor and UTC day: readings, non-empty minutes and percent of 86,400 expected.
SELECT sensor_id, CAST(to_timestamp(floor(TS / 86400) * 86400) AT TIME ZONE 'UTC' AS DATE) AS day,
       count(*) AS readings, count(DISTINCT floor(TS / 60)) AS minutes,
       CAST(count(*) AS DOUBLE) / 86400 * 100 AS data_percent
FROM readings WHERE TS IS NOT NULL GROUP BY 1, 2
