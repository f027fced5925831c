-- Topics that two or more current sensors would claim.
SELECT topic, count(*) AS sensors, list_sort(list(sensor_id)) AS sensor_ids
FROM (${catalog}) c GROUP BY topic HAVING count(*) >= 2
