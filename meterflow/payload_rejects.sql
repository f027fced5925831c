-- Messages whose payload cannot be decoded, with the first reason that applies.
WITH m AS (SELECT "partition", "offset", decode(key) AS key, decode(value) AS value FROM feed_messages),
r AS (
  SELECT *, CASE
    WHEN value IS NULL THEN 'null'
    WHEN regexp_full_match(value, '\s*') THEN 'empty'
    WHEN len(string_split(value, ',')) <> 35 THEN 'field_count'
    WHEN NOT regexp_full_match(value, '\s*${number}\s*(?:,\s*${number}\s*){34}') THEN 'not_numeric'
  END AS reason FROM m
)
SELECT * FROM r WHERE reason IS NOT NULL
