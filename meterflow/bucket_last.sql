-- Per sensor and minute, arrival time and counters of the last reading, nulls kept.
SELECT sensor_id, floor(TS / 60) * 60 AS ts,
       last(TS_RECV ORDER BY TS, TS_RECV, srl NULLS FIRST) AS TS_RECV,
       last(FwdWh ORDER BY TS, TS_RECV, srl NULLS FIRST) AS FwdWh,
       last(FwdVAh ORDER BY TS, TS_RECV, srl NULLS FIRST) AS FwdVAh,
       last(FwdVARhR ORDER BY TS, TS_RECV, srl NULLS FIRST) AS FwdVARhR,
       last(FwdVARhC ORDER BY TS, TS_RECV, srl NULLS FIRST) AS FwdVARhC
FROM readings WHERE TS IS NOT NULL
GROUP BY 1, 2
