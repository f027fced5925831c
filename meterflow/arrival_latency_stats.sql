-- Per sensor: readings, late readings and arrival delay statistics.
SELECT sensor_id, count(*) AS readings, count(*) FILTER (WHERE TS_RECV - TS > 60) AS late,
       avg(TS_RECV - TS) AS mean_latency, max(TS_RECV - TS) AS max_latency
FROM readings WHERE TS IS NOT NULL GROUP BY sensor_id
