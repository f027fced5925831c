-- Per sensor, stored rows whose four counters are equal.
SELECT sensor_id, count(*) AS rows, min(CAST(ts AS DOUBLE)) AS first_ts, max(CAST(ts AS DOUBLE)) AS last_ts
FROM minute_rollups
WHERE FwdWh IS NOT NULL AND FwdVAh IS NOT NULL AND FwdVARhC IS NOT NULL AND FwdVARhR IS NOT NULL
  AND FwdWh = FwdVAh AND FwdWh = FwdVARhC AND FwdWh = FwdVARhR
GROUP BY sensor_id
