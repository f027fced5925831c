-- A minute rollup keyed by its device-time window instead of ts.
SELECT struct_pack("start" := to_timestamp(ts), "end" := to_timestamp(ts + 60)) AS window,
       sensor_id, srl, F, W, W1, W2, W3, V1, V2, V3, A, A1, A2, A3, VAR, VAR1, VAR2, VAR3,
       VA, VA1, VA2, VA3, PF, PF1, PF2, PF3, TS_RECV, FwdVAh, FwdVARhC, FwdVARhR, FwdWh,
       delta_FwdWh, data_percent
FROM (${rollup}) r
