-- Valid messages on topics that no current sensor holds but some catalog record once gave.
WITH recs AS (${records}), senders AS (
  SELECT DISTINCT sensor_id, 'data/' || location || '/' ||
         CASE channel WHEN 1 THEN 'rish' WHEN 3 THEN 'sch' WHEN 5 THEN 'temp' WHEN 7 THEN 'dht' ELSE '' END || '/' || mac_id AS topic
  FROM recs
  WHERE sensor_id IS NOT NULL AND channel IS NOT NULL
), pending AS (
  SELECT * FROM (${decoded}) d WHERE sensor_topic NOT IN (SELECT topic FROM (${catalog}) c)
)
${landed}
