-- Local date-time text of every stored rollup minute in ${zone}.
SELECT DISTINCT CAST(ts AS DOUBLE) AS ts,
       strftime(timezone('${zone}', to_timestamp(ts)), '%Y-%m-%d %H:%M:%S') AS label
FROM minute_rollups
