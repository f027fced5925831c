-- Every message as topic text, payload text and arrival time.
SELECT decode(key) AS topic, decode(value) AS value, "timestamp" FROM feed_messages
