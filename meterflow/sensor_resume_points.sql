-- Where each sensor's own backfill resumes.
WITH s AS (SELECT sensor_id, coalesce(min(TS), 0) AS smin FROM readings GROUP BY 1),
t AS (SELECT sensor_id, max(CAST(ts AS DOUBLE)) AS tmax FROM minute_rollups GROUP BY 1)
SELECT s.sensor_id,
       CAST(CASE WHEN coalesce(t.tmax, 0) >= ${base} THEN t.tmax + 60
            ELSE floor(greatest(s.smin, ${base}) / 60) * 60 END AS DOUBLE) AS start_ts
FROM s LEFT JOIN t USING (sensor_id)
