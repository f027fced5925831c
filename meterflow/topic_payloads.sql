-- Payload text of the messages on the incomer's current topic.
SELECT decode(value) AS value FROM feed_messages
WHERE decode(key) = (SELECT topic FROM (${catalog}) c WHERE sensor_id = '${sensor}')
