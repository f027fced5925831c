"""Property tests: the rollup against a plain-Python rollup of random readings."""

import math

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from meterflow.functions.time import civil_to_epoch
from meterflow.operators.rollup import rollup
from meterflow.schema import READINGS_COLUMNS, READINGS_SCHEMA

T0 = 1709251200.0

# Made-up readings: few sensors and times so that ties, repeats and nulls are common.
reading = st.fixed_dictionaries({
    "sensor_id": st.sampled_from(["a", "b", "B "]),
    "TS": st.one_of(st.none(), st.sampled_from([0.0, 0.5, 30.0, 59.99, 60.0, 61.0, 3599.0]).map(lambda x: T0 + x)),
    "TS_RECV": st.sampled_from([0.0, 1.0, 2.0]).map(lambda x: T0 + x),
    "srl": st.one_of(st.none(), st.sampled_from([1.0, 2.0, 3.0])),
    "W": st.one_of(st.none(), st.integers(-5, 50).map(float)),
    "VA": st.one_of(st.none(), st.integers(0, 50).map(float)),
    "FwdWh": st.one_of(st.none(), st.integers(0, 1000).map(float)),
})


def brute(rows):
    """Plain-Python minute rollup of the columns the rows carry."""
    groups: dict = {}
    for r in rows:
        if r["TS"] is None:
            continue
        groups.setdefault((r["sensor_id"], math.floor(r["TS"] / 60) * 60.0), []).append(r)
    out = {}
    for key, rs in groups.items():
        rs = sorted(rs, key=lambda r: (r["TS"], r["TS_RECV"], r["srl"] is not None, r["srl"] or 0))

        def mean(c):
            v = [r[c] for r in rs if r[c] is not None]
            return sum(v) / len(v) if v else None

        w, va = mean("W"), mean("VA")
        first, last = rs[0], rs[-1]
        delta = None if first["FwdWh"] is None or last["FwdWh"] is None else last["FwdWh"] - first["FwdWh"]
        out[key] = dict(
            W=w, VA=va, PF=None if w is None or va is None or va == 0 else w / va,
            srl=first["srl"], TS_RECV=last["TS_RECV"], FwdWh=last["FwdWh"], delta_FwdWh=delta,
            data_percent=len(rs) / 60 * 100,
        )
    return out


def ties_decide(rows) -> bool:
    """Whether the first and last rows of every minute are fixed by the order."""
    seen: dict = {}
    for r in rows:
        if r["TS"] is not None:
            k = (r["sensor_id"], math.floor(r["TS"] / 60), r["TS"], r["TS_RECV"], r["srl"])
            seen.setdefault(k, set()).add((r["srl"], r["FwdWh"]))
    return all(len(v) == 1 for v in seen.values())


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=st.lists(reading, min_size=1, max_size=40), partitions=st.integers(1, 4))
def test_rollup_equals_plain_python(spark, rows, partitions):
    df = spark.createDataFrame([tuple(r.get(c) for c in READINGS_COLUMNS) for r in rows], READINGS_SCHEMA)
    got = {(r.sensor_id, r.ts): r for r in rollup(df.repartition(partitions)).collect()}
    want = brute(rows)
    assert set(got) == set(want)
    exact_ends = ties_decide(rows)
    for key, w in want.items():
        g = got[key]
        for c in ("W", "VA", "PF", "data_percent"):
            assert (g[c] is None and w[c] is None) or g[c] == pytest.approx(w[c])
        if exact_ends:
            for c in ("srl", "TS_RECV", "FwdWh", "delta_FwdWh"):
                assert g[c] == w[c]


def test_civil_fields_round_trip_and_invalid_dates_raise(spark):
    df = spark.createDataFrame([(2024, 3, 1, 5, 30, 0)], "y int, mo int, d int, h int, mi int, s int")
    assert df.select(civil_to_epoch("y", "mo", "d", "h", "mi", "s", "Asia/Kolkata").alias("e")).first().e == T0
    bad = spark.createDataFrame([(2024, 4, 31, 0, 0, 0)], "y int, mo int, d int, h int, mi int, s int")
    with pytest.raises(Exception):
        bad.select(civil_to_epoch("y", "mo", "d", "h", "mi", "s", "Asia/Kolkata")).collect()
    empty = spark.createDataFrame([(None, 4, 1, 0, 0, 0)], "y int, mo int, d int, h int, mi int, s int")
    assert empty.select(civil_to_epoch("y", "mo", "d", "h", "mi", "s", "UTC").alias("e")).first().e is None
