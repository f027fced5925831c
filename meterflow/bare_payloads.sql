-- Valid payloads as 35 doubles, device time named timestamp.
SELECT srl, TS AS "timestamp", VA, W, VAR, PF, VLL, VLN, A, F, VA1, W1, VAR1, PF1, V12, V1, A1,
       VA2, W2, VAR2, PF2, V23, V2, A2, VA3, W3, VAR3, PF3, V31, V3, A3, FwdVAh, FwdWh, FwdVARhR, FwdVARhC
FROM (${decoded}) d
