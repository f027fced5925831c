-- Per sensor minute, largest phase-current deviation from the phase average, in percent.
WITH m AS (
  SELECT sensor_id, floor(TS / 60) * 60 AS ts, avg(A1) AS A1, avg(A2) AS A2, avg(A3) AS A3
  FROM readings WHERE TS IS NOT NULL GROUP BY 1, 2
), a AS (SELECT *, (A1 + A2 + A3) / 3 AS m FROM m WHERE A1 IS NOT NULL AND A2 IS NOT NULL AND A3 IS NOT NULL)
SELECT sensor_id, ts, greatest(abs(A1 - m), abs(A2 - m), abs(A3 - m)) / m * 100 AS imbalance_pct
FROM a WHERE m > 0
