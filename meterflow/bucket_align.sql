-- Each reading's device time and the start of its minute.
SELECT sensor_id, TS, floor(TS / 60) * 60 AS bucket FROM readings
