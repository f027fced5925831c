-- Rollup rows a whole-table backfill appends: from the resume point to the latest arrival.
WITH start AS (${resume}),
stop AS (SELECT ceil(max(TS_RECV) / 60) * 60 AS e FROM readings)
SELECT r.* FROM (${rollup}) r, start, stop WHERE r.ts >= start.start_ts AND r.ts < stop.e
