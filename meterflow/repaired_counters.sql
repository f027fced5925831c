-- Stored rollups; rows whose four counters are equal take the other three from a fresh rollup.
SELECT s.* EXCLUDE (legacy) REPLACE (
         CASE WHEN legacy THEN r.FwdVAh ELSE s.FwdVAh END AS FwdVAh,
         CASE WHEN legacy THEN r.FwdVARhC ELSE s.FwdVARhC END AS FwdVARhC,
         CASE WHEN legacy THEN r.FwdVARhR ELSE s.FwdVARhR END AS FwdVARhR)
FROM (SELECT *, coalesce(FwdWh = FwdVAh AND FwdWh = FwdVARhC AND FwdWh = FwdVARhR, false) AS legacy FROM (${stored}) x) s
LEFT JOIN (${rollup}) r ON s.sensor_id = r.sensor_id AND s.ts = r.ts
