-- Total real power per location and one-minute window, summing sensor means.
WITH m AS (
  SELECT sensor_id, floor(TS / 60) * 60 AS ts, avg(W) AS W FROM readings WHERE TS IS NOT NULL GROUP BY 1, 2
)
SELECT c.location, struct_pack("start" := to_timestamp(m.ts), "end" := to_timestamp(m.ts + 60)) AS window,
       sum(m.W) AS W, count(*) AS sensors
FROM m JOIN (${catalog}) c USING (sensor_id) WHERE m.W IS NOT NULL GROUP BY c.location, m.ts
