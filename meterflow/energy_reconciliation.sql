-- Per sensor and UTC day, energy by the counter's rises against the sum of minute deltas.
WITH steps AS (
  SELECT sensor_id, floor(TS / 86400) AS d, TS, TS_RECV, srl, FwdWh,
         FwdWh - lag(FwdWh) OVER (PARTITION BY sensor_id, floor(TS / 86400)
                                  ORDER BY TS, TS_RECV NULLS FIRST, srl NULLS FIRST) AS step
  FROM readings WHERE TS IS NOT NULL AND FwdWh IS NOT NULL
), days AS (
  SELECT sensor_id, d,
         last(FwdWh ORDER BY TS, TS_RECV, srl NULLS FIRST) - first(FwdWh ORDER BY TS, TS_RECV, srl NULLS FIRST) AS rise_wh,
         count(*) FILTER (step < 0) AS resets, coalesce(sum(step) FILTER (step > 0), 0) AS used_wh
  FROM steps GROUP BY ALL
), minutes AS (
  SELECT sensor_id, floor(ts / 86400) AS d, sum(delta_FwdWh) AS minute_wh FROM (${rollup}) r GROUP BY ALL
)
SELECT sensor_id, DATE '1970-01-01' + CAST(d AS INTEGER) AS day, coalesce(minute_wh, 0) AS minute_wh,
       rise_wh, resets, used_wh, round(used_wh - coalesce(minute_wh, 0), 3) AS lost_wh
FROM days LEFT JOIN minutes USING (sensor_id, d)
