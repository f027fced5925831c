-- Feed messages with a valid payload: topic text, arrival seconds, and the 35 fields.
WITH m AS (
  SELECT *, decode(key) AS sensor_topic, decode(value) AS v FROM feed_messages
), ok AS (
  SELECT *, list_transform(string_split(v, ','), lambda x: TRY_CAST(regexp_replace(x, '^\s+|\s+$', '', 'g') AS DOUBLE)) AS f
  FROM m
  WHERE v IS NOT NULL AND regexp_full_match(v, '\s*${number}\s*(?:,\s*${number}\s*){34}')
)
SELECT sensor_topic, "partition", "offset", "timestamp", topic AS feed_topic,
       epoch_ms("timestamp") / 1000.0 AS TS_RECV,
       f[1] AS srl, f[2] AS TS, f[3] AS VA, f[4] AS W, f[5] AS VAR, f[6] AS PF, f[7] AS VLL, f[8] AS VLN,
       f[9] AS A, f[10] AS F, f[11] AS VA1, f[12] AS W1, f[13] AS VAR1, f[14] AS PF1, f[15] AS V12,
       f[16] AS V1, f[17] AS A1, f[18] AS VA2, f[19] AS W2, f[20] AS VAR2, f[21] AS PF2, f[22] AS V23,
       f[23] AS V2, f[24] AS A2, f[25] AS VA3, f[26] AS W3, f[27] AS VAR3, f[28] AS PF3, f[29] AS V31,
       f[30] AS V3, f[31] AS A3, f[32] AS FwdVAh, f[33] AS FwdWh, f[34] AS FwdVARhR, f[35] AS FwdVARhC
FROM ok
