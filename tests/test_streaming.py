"""Streaming rollups: late data, batching independence, restarts."""

import os
import time

import pytest

from conftest import data_dir
from frames import same, spark_rows
from meterflow.operators.catalog import catalog_load
from meterflow.operators.rollup import rollup
from meterflow.schema import READINGS_COLUMNS, READINGS_SCHEMA
from meterflow.sources.feed import stream_feed
from meterflow.sources.readings import read_readings, stream_readings
from meterflow.streaming import sinks
from meterflow.streaming.jobs import run_topic_rollup
from meterflow.streaming.live import window_rows, windowed_rollup
from meterflow.streaming.monitor import reading_account
from meterflow.workspace import new_run_dir

T0 = 1704067200.0


def land(spark, folder, batches):
    """Write each batch of readings as its own file, oldest first."""
    for i, rows in enumerate(batches):
        full = [tuple(r.get(c) for c in READINGS_COLUMNS) for r in rows]
        df = spark.createDataFrame(full, READINGS_SCHEMA).coalesce(1)
        df.write.mode("append").parquet(folder)
        stamp = time.time() - 1000 + i * 10
        for name in os.listdir(folder):
            p = os.path.join(folder, name)
            if name.endswith(".parquet") and os.path.getmtime(p) > stamp + 5:
                os.utime(p, (stamp, stamp))


LATE = [[(0, 10), (30, 20)], [(1200, 40)], [(1210, 60)], [(45, 90), (900, 70)], [(3600, 0)]]


def late_batches():
    return [[dict(sensor_id="s", TS_RECV=T0 + t, TS=T0 + t, srl=float(t), W=float(w)) for t, w in b] for b in LATE]


def run_stream(spark, df, mode):
    run = new_run_dir(spark, "test-stream")
    if mode == "complete":
        sinks.run(sinks.complete_to_table(df, f"{run}/sink", f"{run}/cp"))
    else:
        sinks.run(sinks.append_to_table(df, f"{run}/sink", f"{run}/cp", mode))
    return spark.read.parquet(f"{run}/sink").drop("batch_id")


def means(df):
    rows = window_rows(df).select("ts", "W", "data_percent").collect()
    return {r.ts - T0: (r.W, round(r.data_percent * 60 / 100)) for r in rows}


@pytest.fixture()
def landed(spark):
    folder = new_run_dir(spark, "late-input")
    land(spark, folder, late_batches())
    return folder


def test_complete_mode_revises_late_windows(spark, landed):
    stream = stream_readings(spark, landed, max_files_per_trigger=1)
    got = means(run_stream(spark, windowed_rollup(stream), "complete"))
    assert got == {0: (40.0, 3), 900: (70.0, 1), 1200: (50.0, 2), 3600: (0.0, 1)}


def test_watermark_drops_late_rows_and_withholds_open_windows(spark, landed):
    stream = stream_readings(spark, landed, max_files_per_trigger=1)
    got = means(run_stream(spark, windowed_rollup(stream, watermark="10 minutes"), "append"))
    assert got == {0: (15.0, 2), 900: (70.0, 1), 1200: (50.0, 2)}


def test_stream_equals_batch_whatever_the_batching(spark):
    readings = read_readings(spark, f"{data_dir('sf0.001')}/readings.parquet")
    folder = new_run_dir(spark, "split-input")
    readings.repartition(4).write.parquet(folder)
    stream = stream_readings(spark, folder, max_files_per_trigger=1)
    streamed = window_rows(run_stream(spark, windowed_rollup(stream), "complete"))
    assert same(spark_rows(streamed.select(*rollup(readings).columns)), spark_rows(rollup(readings)))


def test_restarted_live_rollup_equals_one_run(spark):
    from meterflow.streaming import jobs as live

    folder = data_dir("sf0.001")
    assert same(spark_rows(live.stream_restart(spark, folder)), spark_rows(live.live_topic_rollup(spark, folder)))


def test_sensor_without_topic_fails_before_starting(spark):
    from meterflow.streaming import jobs as live

    with pytest.raises(LookupError):
        live.sensor_live_rollup(spark, data_dir("sf0.001"), sensor_id="power_none_listed")


@pytest.mark.parametrize("times, late", [([0, 2000, 100, 2100], 0), ([0, 2000, 2100, 100, 2200], 1)])
def test_every_reading_is_accounted_for(spark, times, late):
    folder = new_run_dir(spark, "account")
    land(spark, folder, [[dict(sensor_id="s", TS_RECV=T0 + 2000, TS=T0 + t)] for t in times] + [
        [dict(sensor_id="fast", TS_RECV=T0, TS=T0 + 86400), dict(sensor_id="fast", TS_RECV=T0)]])
    rolled = run_stream(spark, windowed_rollup(stream_readings(spark, folder, max_files_per_trigger=1), watermark="10 minutes"), "append")
    got = {r.sensor_id: r for r in reading_account(read_readings(spark, folder), rolled).collect()}
    assert tuple(got["fast"]) == ("fast", 2, 1, 1, 0, 0, 0)
    assert got["s"].late == late
    assert all(r.received == sum(r[2:]) for r in got.values())


def test_a_sensor_registered_between_triggers_appears(spark):
    """Made-up messages and catalog."""
    run = new_run_dir(spark, "late-registration")
    payload = ",".join(["1", str(T0)] + ["5"] * 33)
    message = spark.createDataFrame([(b"data/hall/sch/1", payload.encode())], "key binary, value binary").selectExpr(
        "*", "'data' AS topic", "0 AS partition", "0L AS offset", "timestamp_seconds(0) AS timestamp", "0 AS timestampType")
    sensors = []

    def catalog():
        return spark.createDataFrame(sensors, "sensor_id string, topic string")

    for n in range(2):
        message.write.mode("append").parquet(f"{run}/landing")
        rolled = run_topic_rollup(spark, stream_feed(spark, f"{run}/landing"), catalog, run)
        assert [(r.sensor_id, r.W) for r in rolled.collect()] == [("s", 5.0)] * n
        sensors.append(("s", "data/hall/sch/1"))


def test_upserting_stream_survives_a_restart(spark):
    from meterflow.plans import target
    from meterflow.streaming.live import keep_current

    readings = read_readings(spark, f"{data_dir('sf0.001')}/readings.parquet")
    landing = new_run_dir(spark, "upsert-landing")
    run = new_run_dir(spark, "upsert-run")
    middle = readings.agg({"TS_RECV": "median"}).first()[0]
    readings.where(f"TS_RECV <= {middle}").write.parquet(landing)
    keep_current(spark, stream_readings(spark, landing), f"{run}/table", f"{run}/cp")
    readings.where(f"TS_RECV > {middle}").write.mode("append").parquet(landing)
    keep_current(spark, stream_readings(spark, landing), f"{run}/table", f"{run}/cp")
    table = target.read_table(spark, f"{run}/table")
    assert table.groupBy("sensor_id", "ts").count().where("count > 1").count() == 0
    assert same(spark_rows(table), spark_rows(rollup(readings)))


def test_feed_landing_survives_a_restart_without_landing_twice(spark):
    from meterflow.jobs import _catalog
    from meterflow.operators.decode import decode_readings
    from meterflow.plans.landing import compact_ledger, land_feed

    folder = data_dir("sf0.001")
    feed = spark.read.parquet(f"{folder}/feed_messages.parquet")
    catalog = _catalog(spark, folder)
    landing = new_run_dir(spark, "feed-landing")
    out = new_run_dir(spark, "feed-out")
    middle = feed.agg({"offset": "median"}).first()[0]
    feed.where(f"offset <= {middle}").write.parquet(landing)
    land_feed(spark, landing, catalog, out)
    # The second piece overlaps the first: its copies must not land again.
    feed.where(f"offset >= {middle} - 5").write.mode("append").parquet(landing)
    landed = land_feed(spark, landing, catalog, out)
    compact_ledger(spark, out)
    feed.write.mode("append").parquet(landing)
    landed = land_feed(spark, landing, catalog, out)
    want = decode_readings(feed.dropDuplicates(["topic", "partition", "offset"]), catalog)
    assert same(spark_rows(landed), spark_rows(want))


def test_replayed_messages_leave_the_quarantine_once(spark, monkeypatch):
    """Made-up messages and catalog: sensor s moved from hall 1 to hall 2 and still sends on its old topic."""
    from meterflow.plans import landing

    run = new_run_dir(spark, "replay")
    payload = ",".join(["1", str(T0)] + ["5"] * 33)
    sent = [(b"data/hall1/sch/1", 0), (b"data/hall2/sch/1", 1), (b"data/nowhere/sch/1", 2), (None, 3)]
    spark.createDataFrame([(k, payload.encode(), n) for k, n in sent], "key binary, value binary, offset long").selectExpr(
        "key", "value", "'data' AS topic", "0 AS partition", "offset", "timestamp_seconds(offset) AS timestamp", "0 AS timestampType"
    ).write.parquet(f"{run}/landing")
    records = spark.createDataFrame([(0, 0, "s", "hall1", 3, "1"), (0, 1, "s", "hall2", 3, "1")],
                                    "page_id long, pos int, sensor_id string, location string, channel int, mac_id string")
    out = f"{run}/out"

    def landed():
        return sorted(r.TS_RECV for r in landing.land_feed(spark, f"{run}/landing", catalog_load(records), out).collect())

    assert landed() == [1]
    with monkeypatch.context() as m:  # a stop after the readings were written
        m.setattr(landing, "MESSAGE_ID", None)
        m.setattr(landing, "quarantined_messages", lambda spark, out: spark.read.parquet(f"{out}/quarantine").drop("batch_id"))
        with pytest.raises(TypeError):
            landing.replay_quarantine(spark, out, records)
    assert [(r.sensor_id, r.TS_RECV) for r in landing.replay_quarantine(spark, out, records).collect()] == [("s", 0)]
    assert landing.replay_quarantine(spark, out, records).isEmpty()
    assert landed() == [0, 1]
    assert sorted(r.offset for r in landing.quarantined_messages(spark, out).collect()) == [2, 3]


def test_strict_landing_stops_at_a_bad_payload(spark):
    from meterflow.jobs import _catalog
    from meterflow.plans.landing import land_feed

    folder = data_dir("sf0.001")
    with pytest.raises(Exception, match="not_numeric|field_count|empty|null|unresolved_topic"):
        land_feed(spark, f"{folder}/feed_messages.parquet", _catalog(spark, folder),
                  new_run_dir(spark, "strict"), strict=True)


def test_a_fast_clock_does_not_make_other_sensors_late(spark):
    # Made-up readings: sensor "fast" reports a device time a day ahead of its
    # arrival; the others are punctual and must all be rolled up.
    folder = new_run_dir(spark, "fast-clock")
    batches = [
        [dict(sensor_id="fast", TS_RECV=T0, TS=T0 + 86400, W=1.0)],
        [dict(sensor_id="s", TS_RECV=T0 + 5, TS=T0 + 5, W=10.0)],
        [dict(sensor_id="s", TS_RECV=T0 + 7200, TS=T0 + 7200, W=20.0)],
    ]
    land(spark, folder, batches)
    stream = stream_readings(spark, folder, max_files_per_trigger=1)
    got = means(run_stream(spark, windowed_rollup(stream, watermark="10 minutes"), "append"))
    assert got == {0: (10.0, 1)}
