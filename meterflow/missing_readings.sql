-- Landed feed readings whose sensor and device time no stored reading has.
SELECT l.* FROM (${landed}) l
WHERE NOT EXISTS (SELECT 1 FROM readings r WHERE r.sensor_id = l.sensor_id AND r.TS = l.TS)
