-- Per catalog sensor and calendar month of ${zone}: energy, half-hour peak demand and power factor.
WITH rows AS (
  SELECT *, CAST(date_trunc('month', timezone('${zone}', to_timestamp(TS))) AS DATE) AS month
  FROM readings WHERE TS - TS_RECV <= ${ahead}
), steps AS (
  SELECT sensor_id, month, FwdWh - lag(FwdWh) OVER (PARTITION BY sensor_id ORDER BY TS, TS_RECV, srl NULLS FIRST) AS step
  FROM rows WHERE FwdWh IS NOT NULL
), energy AS (
  SELECT sensor_id, month, sum(step) FILTER (step > 0) AS energy_wh FROM steps GROUP BY ALL
), halves AS (
  SELECT sensor_id, month, floor(TS / 1800) * 1800 AS half, avg(W) AS W FROM rows GROUP BY ALL HAVING avg(W) IS NOT NULL
), peaks AS (
  SELECT DISTINCT ON (sensor_id, month) sensor_id, month, W AS peak_W, half AS peak_ts
  FROM halves ORDER BY sensor_id, month, W DESC, half
), months AS (
  SELECT sensor_id, month, avg(W) / nullif(avg(VA), 0) AS PF FROM rows GROUP BY ALL
)
SELECT sensor_id, month, location, coalesce(energy_wh, 0) AS energy_wh, peak_W, peak_ts, PF
FROM months JOIN (${catalog}) c USING (sensor_id)
LEFT JOIN energy USING (sensor_id, month) LEFT JOIN peaks USING (sensor_id, month)
