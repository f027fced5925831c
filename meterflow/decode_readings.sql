-- Decoded payloads as readings, one row per message and catalog sensor holding its topic.
SELECT c.sensor_id, d.TS_RECV, d.srl, d.TS, d.VA, d.W, d.VAR, d.PF, d.VLL, d.VLN, d.A, d.F,
       d.VA1, d.W1, d.VAR1, d.PF1, d.V12, d.V1, d.A1, d.VA2, d.W2, d.VAR2, d.PF2, d.V23, d.V2, d.A2,
       d.VA3, d.W3, d.VAR3, d.PF3, d.V31, d.V3, d.A3, d.FwdVAh, d.FwdWh, d.FwdVARhR, d.FwdVARhC
FROM (${decoded}) d JOIN (${catalog}) c ON d.sensor_topic = c.topic
