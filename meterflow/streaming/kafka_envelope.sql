-- Messages of the broker topic "data", key and value binary.
SELECT key, value, "partition", "offset", "timestamp" FROM feed_messages WHERE topic = 'data'
