-- One current record per sensor: the last complete record in catalog order.
WITH recs AS (${records}), ok AS (
  SELECT *, CASE channel WHEN 1 THEN 'rish' WHEN 3 THEN 'sch' WHEN 5 THEN 'temp' WHEN 7 THEN 'dht' ELSE '' END AS family
  FROM recs
  WHERE sensor_id IS NOT NULL AND location IS NOT NULL AND channel IS NOT NULL AND mac_id IS NOT NULL
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY sensor_id ORDER BY page_id DESC, pos DESC) AS rn FROM ok
)
SELECT sensor_id, location, channel, mac_id, family,
       'data/' || location || '/' || family || '/' || mac_id AS topic
FROM ranked WHERE rn = 1
