-- One row per JSON record of the catalog pages, fields as text, channel as an integer.
WITH pages AS (
  SELECT page_id, CAST(from_json(body, '["JSON"]') AS JSON[]) AS arr FROM sensor_pages
), recs AS (
  SELECT page_id, i - 1 AS pos, arr[i] AS r
  FROM pages, LATERAL (SELECT unnest(generate_series(1, len(arr))) AS i)
), fields AS (
  SELECT page_id, CAST(pos AS INTEGER) AS pos,
         json_extract_string(r, '$.sensor_id') AS sensor_id,
         json_extract_string(r, '$.location') AS location,
         regexp_replace(json_extract_string(r, '$.channel'), '^\s+|\s+$', '', 'g') AS channel_text,
         json_extract_string(r, '$.mac_id') AS mac_id
  FROM recs
)
SELECT page_id, pos, sensor_id, location,
       CASE WHEN regexp_full_match(channel_text, '[+-]?[0-9]+') THEN TRY_CAST(channel_text AS INTEGER) END AS channel,
       mac_id
FROM fields
