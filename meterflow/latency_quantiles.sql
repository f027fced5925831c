-- Per sensor, the arrival delays at exact ranks ceil(q * n) for q = 0.5, 0.95, 0.99.
WITH l AS (
  SELECT sensor_id, TS_RECV - TS AS latency,
         row_number() OVER (PARTITION BY sensor_id ORDER BY TS_RECV - TS) AS rk,
         count(*) OVER (PARTITION BY sensor_id) AS n
  FROM readings WHERE TS IS NOT NULL
)
SELECT sensor_id,
       max(latency) FILTER (WHERE rk = greatest(1, ceil(0.5 * n))) AS p50,
       max(latency) FILTER (WHERE rk = greatest(1, ceil(0.95 * n))) AS p95,
       max(latency) FILTER (WHERE rk = greatest(1, ceil(0.99 * n))) AS p99
FROM l GROUP BY sensor_id
