-- Rollup rows a per-sensor backfill appends: each sensor from its own resume point.
WITH points AS (${points}),
stop AS (SELECT ceil(max(TS_RECV) / 60) * 60 AS e FROM readings)
SELECT r.* FROM (${rollup}) r JOIN points p USING (sensor_id), stop
WHERE r.ts >= p.start_ts AND r.ts < stop.e
