-- Per sensor and minute, the serial of the first reading, nulls kept.
SELECT sensor_id, floor(TS / 60) * 60 AS ts,
       first(srl ORDER BY TS, TS_RECV, srl NULLS FIRST) AS srl
FROM readings WHERE TS IS NOT NULL
GROUP BY 1, 2
