-- Each message with the current sensor holding its topic, or null.
SELECT f."partition", f."offset", decode(f.key) AS topic, c.sensor_id
FROM feed_messages f LEFT JOIN (${catalog}) c ON decode(f.key) = c.topic
