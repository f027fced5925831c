"""The load forecast against what came to pass, and on made-up readings."""

import math
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from meterflow import jobs
from meterflow.operators.forecast import load_forecast
from meterflow.schema import READINGS_SCHEMA

WEEK = 7 * 86400


@pytest.mark.parametrize("weeks_back", [0, 7])
def test_forecast_beats_each_sensor_mean(spark, weeks_back):
    readings = jobs._readings(spark, data_dir("sf0.1"))
    start = (jobs.latest_arrival(readings) - WEEK) // 86400 * 86400 - weeks_back * WEEK
    sound = [r for r in readings.select("sensor_id", "TS", "TS_RECV", "W").collect() if r.TS is not None and r.W is not None and r.TS - r.TS_RECV <= 600]
    known, actual = defaultdict(list), defaultdict(list)
    for r in sound:
        if r.TS_RECV < start:
            known[r.sensor_id].append(r.W)
        if start <= r.TS < start + WEEK:
            actual[r.sensor_id, r.TS // 3600 * 3600].append(r.W)
    got = {(r.sensor_id, r.ts): r.W for r in jobs.load_forecast(spark, data_dir("sf0.1"), start).collect()}
    assert set(got) == {(s, start + 3600 * h) for s in known for h in range(168)} and None not in got.values()
    pairs = [(sum(w) / len(w), got[key], sum(known[key[0]]) / len(known[key[0]])) for key, w in actual.items() if key in got]
    assert sum(abs(a - f) for a, f, _ in pairs) < 0.8 * sum(abs(a - m) for a, _, m in pairs)


def _readings(spark, rows):
    """Made-up readings of sensor, device time and power that arrive at once."""
    return spark.createDataFrame([tuple({"sensor_id": s, "TS": t, "TS_RECV": t, "W": w}.get(c) for c in READINGS_SCHEMA.names) for s, t, w in rows], READINGS_SCHEMA)


def test_a_short_history_takes_the_common_shape(spark):
    def load(hour):
        return math.exp(0.4 * math.cos((hour % 24 + 0.5) * math.pi / 12))

    rows = [("long", h * 3600.0, 100 * load(h)) for h in range(72)] + [("short", 70 * 3600.0, 7 * load(70)), ("idle", 0.0, 0.0)]
    later = [("long", 80 * 3600.0, 1e9), ("new", 73 * 3600.0, 5.0)]
    got = {(r.sensor_id, r.ts / 3600): r.W for r in load_forecast(_readings(spark, rows + later), 72 * 3600.0, 24).collect()}
    assert len(got) == 72
    for (sensor, hour), power in got.items():
        assert power == pytest.approx({"long": 100, "short": 7, "idle": 0}[sensor] * load(hour))


def test_no_readings_no_forecast(spark):
    assert load_forecast(_readings(spark, []), 0.0).isEmpty()
    one = load_forecast(_readings(spark, [("a", 0.0, -3.0)]), 3600.0)
    assert one.where(F.col("W") == -3.0).count() == 168
