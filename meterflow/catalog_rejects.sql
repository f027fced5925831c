-- Catalog records missing a usable field, naming the first one missing.
SELECT page_id, pos, sensor_id,
       CASE WHEN sensor_id IS NULL THEN 'sensor_id' WHEN location IS NULL THEN 'location'
            WHEN channel IS NULL THEN 'channel' ELSE 'mac_id' END AS missing
FROM (${records}) r
WHERE sensor_id IS NULL OR location IS NULL OR channel IS NULL OR mac_id IS NULL
