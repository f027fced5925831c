-- Mean real power over all readings.
SELECT avg(W) AS W FROM readings
