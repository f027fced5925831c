-- Per sensor and minute, the mean of each gauge over its non-null values.
SELECT sensor_id, floor(TS / 60) * 60 AS ts,
       avg(F) AS F, avg(W) AS W, avg(W1) AS W1, avg(W2) AS W2, avg(W3) AS W3,
       avg(V1) AS V1, avg(V2) AS V2, avg(V3) AS V3,
       avg(A) AS A, avg(A1) AS A1, avg(A2) AS A2, avg(A3) AS A3,
       avg(VAR) AS VAR, avg(VAR1) AS VAR1, avg(VAR2) AS VAR2, avg(VAR3) AS VAR3,
       avg(VA) AS VA, avg(VA1) AS VA1, avg(VA2) AS VA2, avg(VA3) AS VA3
FROM readings WHERE TS IS NOT NULL
GROUP BY 1, 2
