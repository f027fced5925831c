-- Readings from ids the catalog lacks, with the catalog id they most likely mean.
WITH cat AS (${catalog}), per_id AS (
  SELECT sensor_id, count(*) AS rows, min(TS_RECV) AS first_arrival, max(TS_RECV) AS last_arrival
  FROM readings GROUP BY sensor_id
)
SELECT p.sensor_id, p.rows, p.first_arrival, p.last_arrival,
       (SELECT min(c.sensor_id) FROM cat c
         WHERE lower(regexp_replace(c.sensor_id, '^\s+|\s+$', '', 'g'))
             = lower(regexp_replace(p.sensor_id, '^\s+|\s+$', '', 'g'))) AS near
FROM per_id p WHERE p.sensor_id NOT IN (SELECT sensor_id FROM cat)
