-- Key and value of every message as text.
SELECT decode(key) AS key, decode(value) AS value, "partition", "offset", "timestamp" FROM feed_messages
