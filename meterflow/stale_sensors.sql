-- Catalog sensors with no arrival in the hour up to the latest arrival.
WITH now AS (SELECT max(TS_RECV) AS t FROM readings),
last_seen AS (
  SELECT sensor_id, max(TS_RECV) AS last_arrival FROM readings, now WHERE TS_RECV <= now.t GROUP BY sensor_id
)
SELECT c.sensor_id, c.location, l.last_arrival
FROM (${catalog}) c LEFT JOIN last_seen l USING (sensor_id), now
WHERE l.last_arrival IS NULL OR l.last_arrival < now.t - ${horizon}
