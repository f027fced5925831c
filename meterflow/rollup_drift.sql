-- Per sensor and UTC day: stored minutes compared with a fresh rollup, and how many drift.
WITH fresh AS (
  SELECT sensor_id, floor(TS / 60) * 60 AS ts, avg(W) AS fresh_W, CAST(count(*) AS DOUBLE) / 60 * 100 AS fresh_pct
  FROM readings WHERE TS IS NOT NULL GROUP BY 1, 2
), both_sides AS (
  SELECT m.sensor_id, f.ts,
         ((m.W IS NULL) <> (f.fresh_W IS NULL))
           OR coalesce(abs(m.W - f.fresh_W) > 1e-6 * greatest(abs(m.W), abs(f.fresh_W)), false)
         OR ((m.data_percent IS NULL) <> (f.fresh_pct IS NULL))
           OR coalesce(abs(m.data_percent - f.fresh_pct) > 1e-6 * greatest(abs(m.data_percent), abs(f.fresh_pct)), false)
           AS bad
  FROM minute_rollups m JOIN fresh f ON m.sensor_id = f.sensor_id AND CAST(m.ts AS DOUBLE) = f.ts
), per_key AS (SELECT sensor_id, ts, bool_or(bad) AS bad FROM both_sides GROUP BY 1, 2)
SELECT sensor_id, CAST(to_timestamp(floor(ts / 86400) * 86400) AT TIME ZONE 'UTC' AS DATE) AS day,
       count(*) AS minutes, count(*) FILTER (WHERE bad) AS drifted
FROM per_key GROUP BY 1, 2
