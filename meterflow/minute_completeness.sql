-- Per sensor and minute, rows received per 60 expected, times 100.
SELECT sensor_id, floor(TS / 60) * 60 AS ts, CAST(count(*) AS DOUBLE) / 60 * 100 AS data_percent
FROM readings WHERE TS IS NOT NULL
GROUP BY 1, 2
