-- Readings of the listed sensors with device time in [${lo}, ${hi}).
SELECT * FROM (${readings}) r
WHERE TS >= ${lo} AND TS < ${hi} AND sensor_id IN (${sensors})
