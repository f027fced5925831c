-- One copy of every message identified by topic, partition and offset.
SELECT DISTINCT ON (topic, "partition", "offset") key, value, topic, "partition", "offset", "timestamp"
FROM feed_messages
