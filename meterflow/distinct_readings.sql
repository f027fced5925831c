-- One row per distinct reading.
SELECT DISTINCT * FROM (${readings}) r
