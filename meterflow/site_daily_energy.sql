-- Per catalog location and UTC day, the sum of its sensors' daily energy deltas.
WITH d AS (${daily})
SELECT c.location, d.day, sum(d.energy_wh) AS energy_wh, count(*) AS sensors
FROM d JOIN (${catalog}) c USING (sensor_id) GROUP BY 1, 2
