-- Per topic, well-formed messages that no current sensor holds.
SELECT d.sensor_topic AS topic, count(*) AS messages, min(d."timestamp") AS first_seen, max(d."timestamp") AS last_seen
FROM (${decoded}) d
WHERE d.sensor_topic IS NULL OR d.sensor_topic NOT IN (SELECT topic FROM (${catalog}) c)
GROUP BY 1
