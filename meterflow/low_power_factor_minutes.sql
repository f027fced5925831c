-- Sensor minutes whose power factor is below ${threshold}.
WITH m AS (
  SELECT sensor_id, floor(TS / 60) * 60 AS ts, avg(W) AS W, avg(VA) AS VA
  FROM readings WHERE TS IS NOT NULL GROUP BY 1, 2
)
SELECT sensor_id, ts, W / nullif(VA, 0) AS PF, W, VA FROM m
WHERE W / nullif(VA, 0) IS NOT NULL AND W / nullif(VA, 0) < ${threshold}
