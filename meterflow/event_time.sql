-- Every reading plus the instant of its device time.
SELECT *, make_timestamp(CAST(round(TS * 1000000) AS BIGINT)) AS eventTime FROM (${readings}) r
