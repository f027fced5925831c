-- Total real power per catalog location and minute, summing sensor minute means.
WITH m AS (
  SELECT sensor_id, floor(TS / 60) * 60 AS ts, avg(W) AS W
  FROM readings WHERE TS IS NOT NULL GROUP BY 1, 2
)
SELECT c.location, m.ts, sum(m.W) AS W, count(*) AS sensors
FROM m JOIN (${catalog}) c USING (sensor_id)
WHERE m.W IS NOT NULL GROUP BY 1, 2
