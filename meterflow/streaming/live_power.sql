-- Mean real power per sensor and one-minute device-time window.
SELECT struct_pack("start" := to_timestamp(floor(TS / 60) * 60), "end" := to_timestamp(floor(TS / 60) * 60 + 60)) AS window,
       sensor_id, avg(W) AS W
FROM readings WHERE TS IS NOT NULL GROUP BY floor(TS / 60), sensor_id
