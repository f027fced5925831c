-- Sensors registered more than once, first and current location.
WITH ok AS (
  SELECT *, CASE channel WHEN 1 THEN 'rish' WHEN 3 THEN 'sch' WHEN 5 THEN 'temp' WHEN 7 THEN 'dht' ELSE '' END AS family
  FROM (${records}) r
  WHERE sensor_id IS NOT NULL AND location IS NOT NULL AND channel IS NOT NULL AND mac_id IS NOT NULL
)
SELECT sensor_id, count(*) AS records,
       first(location ORDER BY page_id, pos) AS first_location,
       last(location ORDER BY page_id, pos) AS current_location,
       last('data/' || location || '/' || family || '/' || mac_id ORDER BY page_id, pos) AS current_topic
FROM ok GROUP BY sensor_id HAVING count(*) >= 2
