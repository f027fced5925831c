-- Where a whole-table backfill resumes.
WITH t AS (SELECT coalesce(max(CAST(ts AS DOUBLE)), 0) AS tmax FROM minute_rollups),
s AS (SELECT coalesce(min(TS), 0) AS smin FROM readings)
SELECT CAST(CASE WHEN tmax >= ${base} THEN tmax + 60
            ELSE floor(greatest(smin, ${base}) / 60) * 60 END AS DOUBLE) AS start_ts
FROM t, s
