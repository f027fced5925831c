-- Readings whose device time runs more than ${ahead} s ahead of arrival.
SELECT *, TS - TS_RECV AS ahead_s FROM (${readings}) r WHERE TS - TS_RECV > ${ahead}
