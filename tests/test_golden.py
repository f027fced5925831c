"""Hand-built cases for the edges the generated tables may lack."""

import pytest
from pyspark.sql import functions as F

from meterflow.functions.catalog import sensor_family, topic_path
from meterflow.operators import catalog as cat
from meterflow.operators.resume import resume_point, sensor_resume_points
from meterflow.operators.rollup import rollup
from meterflow.schema import READINGS_COLUMNS, READINGS_SCHEMA, ROLLUP_SCHEMA
from meterflow.spec import METER_SPEC, spec_for

T0 = 1704067200.0
BASE = 1475260200.0


def readings(spark, rows):
    """Readings from dicts; unlisted columns are null."""
    full = [tuple(r.get(c) for c in READINGS_COLUMNS) for r in rows]
    return spark.createDataFrame(full, READINGS_SCHEMA)


GOLDEN = [
    dict(sensor_id="a", TS=T0 + 0, srl=1.0, TS_RECV=T0 + 0.5, W=100.0, VA=200.0, FwdWh=1000.0, FwdVAh=2000.0),
    dict(sensor_id="a", TS=T0 + 30, srl=2.0, TS_RECV=T0 + 30.5, W=200.0, VA=200.0, FwdWh=1002.0, FwdVAh=2003.0),
    dict(sensor_id="a", TS=T0 + 59.5, srl=3.0, TS_RECV=T0 + 61, W=300.0, VA=350.0, FwdWh=1005.0, FwdVAh=2007.0),
    dict(sensor_id="a", TS=T0 + 60, srl=4.0, TS_RECV=T0 + 60.5, W=50.0, VA=100.0, FwdWh=1006.0, FwdVAh=2009.0),
    dict(sensor_id="a", TS=T0 + 90, srl=5.0, TS_RECV=T0 + 90.5, W=None, VA=300.0, FwdWh=2.0, FwdVAh=3.0),
    dict(sensor_id="a", TS=T0 + 180, srl=6.0, TS_RECV=T0 + 180.5, W=0.0, VA=0.0, FwdWh=4.0, FwdVAh=6.0),
    dict(sensor_id="b", TS=T0 + 10, srl=8.0, TS_RECV=T0 + 10.5, W=30.0, VA=20.0, FwdWh=50.0, FwdVAh=71.0),
    dict(sensor_id="b", TS=T0 + 10, srl=7.0, TS_RECV=T0 + 10.5, W=10.0, VA=20.0, FwdWh=None, FwdVAh=70.0),
    dict(sensor_id="b", TS=None, srl=9.0, TS_RECV=T0 + 11, W=99.0, VA=99.0, FwdWh=51.0, FwdVAh=72.0),
]

# (sensor, offset, srl, W, VA, PF, TS_RECV offset, FwdWh, FwdVAh, delta, data_percent)
EXPECTED = [
    ("a", 0, 1.0, 200.0, 250.0, 0.8, 61.0, 1005.0, 2007.0, 5.0, 5.0),
    ("a", 60, 4.0, 50.0, 200.0, 0.25, 90.5, 2.0, 3.0, -1004.0, 100 / 30),
    ("a", 180, 6.0, 0.0, 0.0, None, 180.5, 4.0, 6.0, 0.0, 100 / 60),
    ("b", 0, 7.0, 20.0, 20.0, 1.0, 10.5, 50.0, 71.0, None, 100 / 30),
]


@pytest.mark.parametrize("partitions", [1, 3, 7])
def test_rollup_golden_case(spark, partitions):
    df = readings(spark, GOLDEN).repartition(partitions)
    got = {(r.sensor_id, r.ts - T0): r for r in rollup(df).collect()}
    assert len(got) == len(EXPECTED)
    for s, off, srl, w, va, pf, recv, fwh, fvah, delta, pct in EXPECTED:
        r = got[(s, off)]
        assert r.srl == srl and r.W == w and r.VA == va
        assert (r.PF is None) if pf is None else r.PF == pytest.approx(pf)
        assert r.TS_RECV - T0 == recv
        assert r.FwdWh == fwh and r.FwdVAh == fvah
        assert r.delta_FwdWh == delta
        assert r.data_percent == pytest.approx(pct)


def test_legacy_counters_carry_closing_fwdwh(spark):
    rows = rollup(readings(spark, GOLDEN), METER_SPEC.with_legacy_counters()).collect()
    for r in rows:
        assert r.FwdVAh == r.FwdWh and r.FwdVARhC == r.FwdWh and r.FwdVARhR == r.FwdWh


def test_rollup_columns_in_table_order(spark):
    out = rollup(readings(spark, GOLDEN))
    assert out.schema.fieldNames() == ROLLUP_SCHEMA.fieldNames()
    assert all(f.dataType.simpleString() == "double" for f in out.schema.fields[1:])


def test_unknown_spec_name_is_rejected_up_front():
    assert spec_for("SCH_3") is METER_SPEC
    with pytest.raises(KeyError):
        spec_for("sch_9")


@pytest.mark.parametrize("target_max,source_min,start", [
    (600.0, 0.0, 660.0),
    (None, 125.5, 120.0),
    (None, -5000.0, 0.0),
    (None, None, 0.0),
    (0.0, 0.0, 60.0),
])
def test_resume_point_rule(spark, target_max, source_min, start):
    src = readings(spark, [] if source_min is None else [dict(sensor_id="s", TS_RECV=0.0, TS=BASE + source_min)])
    stored = [] if target_max is None else [
        tuple("s" if c == "sensor_id" else (BASE + target_max if c == "ts" else None)
              for c in ROLLUP_SCHEMA.fieldNames())]
    tgt = spark.createDataFrame(stored, ROLLUP_SCHEMA)
    assert resume_point(src, tgt).first().start_ts == BASE + start
    if source_min is not None:
        assert sensor_resume_points(src, tgt).first().start_ts == BASE + start


def payload_frame(spark, values):
    return spark.createDataFrame([(v,) for v in values], "value string")


def test_catalog_rules(spark):
    # Catalog pages made up for the test.
    body1 = ('[{"sensor_id": "a", "location": "north", "channel": 3, "mac_id": "1"},'
             ' {"sensor_id": "b", "location": "north", "channel": "1", "mac_id": 2},'
             ' {"sensor_id": "c", "location": "south", "channel": 5, "mac_id": "3", "notes": "x"}]')
    body2 = ('[{"sensor_id":"d","location":"south","channel":7,"mac_id":"4"},'
             '{"sensor_id":"e","location":"south","channel":9,"mac_id":"5"},'
             '{"sensor_id":"a","location":"east","channel":3,"mac_id":"6"},'
             '{"sensor_id":"f","channel":1,"mac_id":"7"},'
             '{"sensor_id":"g","location":"west","channel":"three","mac_id":"8"},'
             '17]')
    pages = spark.createDataFrame([(2, None, body2), (1, None, body1)], "page_id bigint, fetched_at timestamp, body string")
    records = cat.catalog_records(pages)
    current = {r.sensor_id: r.topic for r in cat.catalog_load(records).collect()}
    assert current == {
        "a": "data/east/sch/6", "b": "data/north/rish/2", "c": "data/south/temp/3",
        "d": "data/south/dht/4", "e": "data/south//5",
    }
    rejects = {r.sensor_id: r.missing for r in cat.catalog_rejects(records).collect()}
    assert rejects == {"f": "location", "g": "channel", None: "sensor_id"}
    assert records.where("page_id = 2").count() == 6
    cut_off = pages.withColumn("body", F.expr("left(body, 100)"))
    with pytest.raises(Exception, match="catalog page [12] is not a JSON array"):
        cat.catalog_load(cat.catalog_records(cut_off)).collect()
    moves = cat.sensor_moves(records).collect()
    assert [(m.sensor_id, m.records, m.first_location, m.current_location) for m in moves] == [("a", 2, "north", "east")]
    fam = spark.createDataFrame([(1,), (3,), (5,), (7,), (9,), (None,)], "c int").select(sensor_family("c").alias("f"))
    assert [r.f for r in fam.collect()] == ["rish", "sch", "temp", "dht", "", None]
    path = spark.createDataFrame([("x", "", "m"), (None, "a", "m")], "l string, f string, m string")
    assert [r.t for r in path.select(topic_path("l", "f", "m").alias("t")).collect()] == ["data/x//m", None]


def test_a_second_spec_with_other_measures(spark):
    from meterflow.spec import RollupSpec

    # A made-up gauge-only family: one mean, no power factor, counters or firsts.
    temp = RollupSpec(name="temp_1", means=("W",), ratios=(), firsts=(), lasts=("TS_RECV",), deltas=(),
                      width=120, rows_per_second=0.5)
    out = rollup(readings(spark, GOLDEN), temp)
    assert out.columns == ["sensor_id", "W", "TS_RECV", "data_percent", "ts"]
    got = {(r.sensor_id, r.ts - T0): r for r in out.collect()}
    assert set(got) == {("a", 0), ("a", 120), ("b", 0)}
    a0 = got[("a", 0)]
    assert a0.W == pytest.approx(650 / 4) and a0.TS_RECV - T0 == 90.5
    assert a0.data_percent == pytest.approx(5 / 60 * 100)
