-- Per sensor and UTC day: first and last FwdWh and their difference.
SELECT sensor_id, CAST(to_timestamp(floor(TS / 86400) * 86400) AT TIME ZONE 'UTC' AS DATE) AS day,
       first(FwdWh ORDER BY TS, TS_RECV, srl NULLS FIRST) AS first_FwdWh,
       last(FwdWh ORDER BY TS, TS_RECV, srl NULLS FIRST) AS last_FwdWh,
       last(FwdWh ORDER BY TS, TS_RECV, srl NULLS FIRST) - first(FwdWh ORDER BY TS, TS_RECV, srl NULLS FIRST) AS energy_wh,
       count(*) AS readings
FROM readings WHERE TS IS NOT NULL AND FwdWh IS NOT NULL GROUP BY 1, 2
