-- The ids of messages with a valid payload whose topic a current sensor holds.
SELECT DISTINCT d.feed_topic AS topic, d."partition", d."offset"
FROM (${decoded}) d JOIN (${catalog}) c ON d.sensor_topic = c.topic
