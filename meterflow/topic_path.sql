-- Message topic of every catalog record.
SELECT page_id, pos,
       'data/' || location || '/' ||
       (CASE WHEN channel IS NULL THEN NULL WHEN channel = 1 THEN 'rish' WHEN channel = 3 THEN 'sch'
             WHEN channel = 5 THEN 'temp' WHEN channel = 7 THEN 'dht' ELSE '' END)
       || '/' || mac_id AS topic
FROM (${records}) r
