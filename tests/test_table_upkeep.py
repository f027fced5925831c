"""Upkeep of the rollup table and its reports, on small tables with known answers."""

import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from frames import same, spark_rows
from meterflow import jobs
from meterflow.operators import catalog, reports
from meterflow.operators.rollup import rollup
from meterflow.plans import target
from meterflow.plans.backfill import update_table
from meterflow.plans.landing import compact_ledger, fill_gaps, land_feed, landed_messages
from meterflow.schema import READINGS_COLUMNS, READINGS_SCHEMA, ROLLUP_COLUMNS, ROLLUP_SCHEMA
from meterflow.sources.readings import read_readings
from meterflow.spec import METER_SPEC
from meterflow.streaming.live import fast_clock_readings, with_event_time
from meterflow.workspace import new_run_dir

DAY0 = 1704067200.0


def readings(spark, rows):
    return spark.createDataFrame([tuple(r.get(c) for c in READINGS_COLUMNS) for r in rows], READINGS_SCHEMA)


def stored(spark, rows):
    return spark.createDataFrame([tuple(r.get(c) for c in ROLLUP_COLUMNS) for r in rows], ROLLUP_SCHEMA)


def stored_minute(sensor, ts, **values):
    return dict(sensor_id=sensor, ts=ts, TS_RECV=ts + 60, data_percent=100.0, **values)


@pytest.fixture
def three_days(spark):
    path = new_run_dir(spark, "three-days")
    target.create_table(spark, stored(spark, [stored_minute(s, DAY0 + 86400 * d, W=1.0) for d in range(3) for s in "ab"]), path)
    return path


def test_merge_opens_only_the_days_it_touches(spark, three_days):
    fresh = stored(spark, [stored_minute("a", DAY0 + 86400, W=2.0)])
    days = target.in_days_of(target.read_with_days(spark, three_days), fresh)
    plan = days._jdf.queryExecution().executedPlan().toString()
    assert str(int((DAY0 + 86400) // 86400)) in plan.partition("PartitionFilters")[2].partition("]")[0]
    assert days.count() == 2


@pytest.mark.parametrize("change", [target.upsert, target.append_new])
def test_a_swap_cut_short_is_redone(spark, three_days, change, monkeypatch):
    with monkeypatch.context() as m:
        m.setattr(target, "_swap", lambda *a: None)  # the run stops once the merged copy is written
        target.upsert(spark, three_days, stored(spark, [stored_minute("a", DAY0 + 86400, W=2.0)]))
    day = f"day={int(DAY0 // 86400) + 1}"
    whole = spark.read.parquet(three_days).where(F.col("day") != int(DAY0 // 86400) + 1)
    damaged = new_run_dir(spark, "damaged")
    whole.write.partitionBy("day").parquet(damaged)  # the table as it is after its day folder was deleted
    spark.read.parquet(target._merge_dir(three_days)).write.partitionBy("day").parquet(target._merge_dir(damaged))
    change(spark, damaged, stored(spark, [stored_minute("c", DAY0 + 5 * 86400, W=3.0)]))
    rows = {(r.sensor_id, r.ts): r.W for r in target.read_table(spark, damaged).collect()}
    assert len(rows) == 7 and rows["a", DAY0 + 86400] == 2.0 and rows["b", DAY0 + 86400] == 1.0, day


@pytest.mark.parametrize("width", [60, 3600])
def test_rebuilt_buckets_use_all_their_readings(spark, width):
    rows = readings(spark, [dict(sensor_id="a", TS=DAY0 + 300 * i, TS_RECV=DAY0 + 300 * i, srl=float(i), W=float(i)) for i in range(36)])
    spec = METER_SPEC.with_width(width)
    whole = rollup(rows, spec)
    keys = target.late_minutes(rows, whole, DAY0 + 3600, spec)
    rebuilt = target.rebuild_minutes(rows, keys, spec)
    assert rebuilt.count() == keys.count() > 0
    assert rebuilt.select("ts", "W", "data_percent").exceptAll(whole.select("ts", "W", "data_percent")).isEmpty()


def test_watermarked_rollups_and_quarantine_share_all_readings(spark):
    rows = readings(spark, [dict(sensor_id=s, TS=DAY0 + ahead, TS_RECV=DAY0) for s in "ab" for ahead in (-9000.0, 0.0, 600.0, 601.0, 86400.0)])
    kept, fast = with_event_time(rows, watermark="10 minutes"), fast_clock_readings(rows)
    assert (kept.count(), fast.count()) == (6, 4)


def test_topic_collisions_names_the_topic(spark):
    current = spark.createDataFrame([("a", "t1"), ("b", "t1"), ("c", "t2"), ("d", None)], "sensor_id string, topic string")
    assert [r.topic for r in catalog.topic_collisions(current).collect()] == ["t1"]


def test_low_power_factor_minutes_finds_the_minute(spark):
    rows = readings(spark, [dict(sensor_id="a", TS=DAY0, TS_RECV=DAY0, W=70.0, VA=100.0), dict(sensor_id="a", TS=DAY0 + 60, TS_RECV=DAY0, W=90.0, VA=100.0)])
    assert reports.low_power_factor_minutes(rows, 0.8).count() == 1


def test_legacy_rows_counts_equal_counters(spark):
    old = dict(FwdWh=5.0, FwdVAh=5.0, FwdVARhC=5.0, FwdVARhR=5.0)
    rows = stored(spark, [stored_minute("a", DAY0, **old), stored_minute("a", DAY0 + 60, **old | {"FwdVAh": 6.0}), stored_minute("b", DAY0)])
    assert [r.sensor_id for r in reports.legacy_rows(rows).collect()] == ["a"]


def test_rollup_audit_compares_common_minutes(spark):
    rows = readings(spark, [dict(sensor_id="a", TS=DAY0 + 60 * i, TS_RECV=DAY0, W=1.0) for i in range(4)])
    found = reports.rollup_audit(rows, stored(spark, [stored_minute("a", DAY0 + 60, W=1.0), stored_minute("a", DAY0 + 120, W=2.0), stored_minute("z", DAY0, W=1.0)]))
    assert found.count() == 2


def test_landing_goes_on_after_an_empty_file(spark):
    feed = spark.read.parquet(f"{data_dir('odd')}/feed_messages.parquet")
    sensors = catalog.catalog_load(catalog.catalog_records(spark.read.parquet(f"{data_dir('odd')}/sensor_pages.parquet")))
    run = new_run_dir(spark, "empty-first")
    for rows in (feed.limit(0), feed, feed):
        rows.coalesce(1).write.mode("append").parquet(f"{run}/feed")
        landed = land_feed(spark, f"{run}/feed", sensors, f"{run}/out")
        compact_ledger(spark, f"{run}/out")
        assert landed.isEmpty() == landed_messages(spark, f"{run}/out").isEmpty() == (rows is not feed)
    want = jobs.land_feed_readings(spark, data_dir("odd"))
    assert want.count() > 0 and same(spark_rows(landed), spark_rows(want))


def test_an_empty_table_is_brought_up_to_date(spark):
    run = new_run_dir(spark, "empty-target")
    target.create_table(spark, spark.createDataFrame([], ROLLUP_SCHEMA), f"{run}/table")
    update_table(spark, f"{data_dir('odd')}/readings.parquet", f"{run}/table")
    assert target.read_table(spark, f"{run}/table").count() > 0


def test_gaps_are_filled_once(spark):
    run = new_run_dir(spark, "gap-fill")
    table = read_readings(spark, f"{data_dir('odd')}/readings.parquet").where("TS is not null")
    table.write.parquet(f"{run}/table")
    table.orderBy("TS").limit(5).withColumn("sensor_id", F.lit("new")).write.parquet(f"{run}/landed")
    landed = read_readings(spark, f"{run}/landed")
    assert [fill_gaps(spark, f"{run}/table", landed).count() for _ in range(2)] == [5, 0]
