-- Stored minutes checked against a fresh rollup of the readings.
WITH fresh AS (
  SELECT sensor_id, floor(TS / 60) * 60 AS ts, avg(W) AS computed_W,
         CAST(count(*) AS DOUBLE) / 60 * 100 AS computed_data_percent
  FROM readings WHERE TS IS NOT NULL GROUP BY 1, 2
)
SELECT f.sensor_id, f.ts, count(*) AS copies, any_value(f.computed_W) AS computed_W,
       any_value(f.computed_data_percent) AS computed_data_percent,
       bool_or(coalesce((m.W IS NULL AND f.computed_W IS NULL) OR
               (abs(m.W - f.computed_W) <= 1e-6 * greatest(abs(m.W), abs(f.computed_W))), false)) AS w_matches
FROM minute_rollups m JOIN fresh f ON m.sensor_id = f.sensor_id AND CAST(m.ts AS DOUBLE) = f.ts
GROUP BY 1, 2
