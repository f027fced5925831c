-- Neighbouring readings of a sensor where the energy counter falls.
WITH o AS (
  SELECT sensor_id, TS, srl, FwdWh,
         lag(FwdWh) OVER (PARTITION BY sensor_id ORDER BY TS, TS_RECV, srl NULLS FIRST) AS before
  FROM readings WHERE TS IS NOT NULL AND FwdWh IS NOT NULL
)
SELECT sensor_id, TS, srl, before AS before_FwdWh, FwdWh AS after_FwdWh FROM o WHERE before > FwdWh
