-- Each message's arrival time as epoch seconds with whole milliseconds.
SELECT "partition", "offset", "timestamp", epoch_ms("timestamp") / 1000.0 AS TS_RECV FROM feed_messages
