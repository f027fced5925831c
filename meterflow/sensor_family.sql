-- Family name of every catalog record's channel.
SELECT page_id, pos, channel,
       CASE WHEN channel IS NULL THEN NULL WHEN channel = 1 THEN 'rish' WHEN channel = 3 THEN 'sch'
            WHEN channel = 5 THEN 'temp' WHEN channel = 7 THEN 'dht' ELSE '' END AS family
FROM (${records}) r
