-- Per sensor: rows, device and arrival time ranges, minutes covered.
SELECT sensor_id, count(*) AS rows, min(TS) AS first_ts, max(TS) AS last_ts,
       min(TS_RECV) AS first_arrival, max(TS_RECV) AS last_arrival,
       count(DISTINCT floor(TS / 60)) AS minutes
FROM readings GROUP BY sensor_id
