-- Per sensor and minute, last minus first FwdWh.
SELECT sensor_id, floor(TS / 60) * 60 AS ts,
       last(FwdWh ORDER BY TS, TS_RECV, srl NULLS FIRST)
         - first(FwdWh ORDER BY TS, TS_RECV, srl NULLS FIRST) AS delta_FwdWh
FROM readings WHERE TS IS NOT NULL
GROUP BY 1, 2
