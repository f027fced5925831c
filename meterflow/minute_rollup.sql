-- Rollup of readings to one row per sensor and bucket of ${width} seconds.
-- First and last follow (TS, TS_RECV, srl) with nulls first; means skip nulls.
SELECT sensor_id,
       first(srl ORDER BY TS, TS_RECV, srl NULLS FIRST) AS srl,
       avg(F) AS F, avg(W) AS W, avg(W1) AS W1, avg(W2) AS W2, avg(W3) AS W3,
       avg(V1) AS V1, avg(V2) AS V2, avg(V3) AS V3,
       avg(A) AS A, avg(A1) AS A1, avg(A2) AS A2, avg(A3) AS A3,
       avg(VAR) AS VAR, avg(VAR1) AS VAR1, avg(VAR2) AS VAR2, avg(VAR3) AS VAR3,
       avg(VA) AS VA, avg(VA1) AS VA1, avg(VA2) AS VA2, avg(VA3) AS VA3,
       avg(W) / nullif(avg(VA), 0) AS PF,
       avg(W1) / nullif(avg(VA1), 0) AS PF1,
       avg(W2) / nullif(avg(VA2), 0) AS PF2,
       avg(W3) / nullif(avg(VA3), 0) AS PF3,
       last(TS_RECV ORDER BY TS, TS_RECV, srl NULLS FIRST) AS TS_RECV,
       last(${vah} ORDER BY TS, TS_RECV, srl NULLS FIRST) AS FwdVAh,
       last(${varhc} ORDER BY TS, TS_RECV, srl NULLS FIRST) AS FwdVARhC,
       last(${varhr} ORDER BY TS, TS_RECV, srl NULLS FIRST) AS FwdVARhR,
       last(FwdWh ORDER BY TS, TS_RECV, srl NULLS FIRST) AS FwdWh,
       last(FwdWh ORDER BY TS, TS_RECV, srl NULLS FIRST)
         - first(FwdWh ORDER BY TS, TS_RECV, srl NULLS FIRST) AS delta_FwdWh,
       CAST(count(*) AS DOUBLE) / (${width} * ${rate}) * 100 AS data_percent,
       floor(TS / ${width}) * ${width} AS ts
FROM ${source} src
WHERE TS IS NOT NULL ${filter}
GROUP BY sensor_id, floor(TS / ${width}) * ${width}
