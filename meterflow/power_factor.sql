-- Per sensor and minute, power factors as ratios of mean real to mean apparent power.
SELECT sensor_id, floor(TS / 60) * 60 AS ts,
       avg(W) / nullif(avg(VA), 0) AS PF,
       avg(W1) / nullif(avg(VA1), 0) AS PF1,
       avg(W2) / nullif(avg(VA2), 0) AS PF2,
       avg(W3) / nullif(avg(VA3), 0) AS PF3
FROM readings WHERE TS IS NOT NULL
GROUP BY 1, 2
