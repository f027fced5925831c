-- Calendar fields of each whole reading second in ${zone}, and back to epoch seconds.
WITH s AS (SELECT DISTINCT floor(TS) AS s FROM readings WHERE TS IS NOT NULL),
f AS (SELECT s, timezone('${zone}', to_timestamp(s)) AS t FROM s)
SELECT s, CAST(year(t) AS INTEGER) AS year, CAST(month(t) AS INTEGER) AS month,
       CAST(day(t) AS INTEGER) AS day, CAST(hour(t) AS INTEGER) AS hour,
       CAST(minute(t) AS INTEGER) AS minute, CAST(second(t) AS INTEGER) AS second,
       s AS epoch
FROM f
