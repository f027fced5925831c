"""Laws of jobs whose results are approximate or whose input is built here."""

import bisect
import math

import pytest

from conftest import data_dir
from frames import duck
from meterflow import jobs
from meterflow.oracle import exact_statement
from meterflow.operators.quality import meter_resets
from meterflow.schema import READINGS_COLUMNS, READINGS_SCHEMA


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_latency_quantiles_within_rank_bound(spark, folder):
    path = data_dir(folder)
    got = {r.sensor_id: r for r in jobs.approx_latency_quantiles(spark, path).collect()}
    lat: dict = {}
    for s, v in duck(path).sql("SELECT sensor_id, TS_RECV - TS FROM readings WHERE TS IS NOT NULL").fetchall():
        lat.setdefault(s, []).append(v)
    assert set(got) == set(lat)
    for s, values in lat.items():
        values.sort()
        n = len(values)
        for q, name in ((0.5, "p50"), (0.95, "p95"), (0.99, "p99")):
            x = getattr(got[s], name)
            lo, hi = bisect.bisect_left(values, x) + 1, bisect.bisect_right(values, x)
            assert hi >= lo, f"{s} {name} {x} is not one of its latencies"
            target = max(1, math.ceil(q * n))
            assert lo - 0.01 * n <= target <= hi + 0.01 * n


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_daily_sensor_counts_within_five_percent(spark, folder):
    path = data_dir(folder)
    got = {r.day: r.sensors for r in jobs.approx_daily_sensors(spark, path).collect()}
    exact = dict(duck(path).sql(exact_statement("daily_sensors")).fetchall())
    assert set(got) == set(exact)
    for day, n in exact.items():
        assert abs(got[day] - n) <= 0.05 * n


def brute_resets(rows):
    """Falls of the counter between neighbours, by sorting in plain Python."""
    out = []
    by_sensor: dict = {}
    for r in rows:
        if r["TS"] is not None and r["FwdWh"] is not None:
            by_sensor.setdefault(r["sensor_id"], []).append(r)
    for s, rs in by_sensor.items():
        rs.sort(key=lambda r: (r["TS"], r["TS_RECV"], r["srl"] is not None, r["srl"] or 0))
        for a, b in zip(rs, rs[1:]):
            if a["FwdWh"] > b["FwdWh"]:
                out.append((s, b["TS"], b["srl"], a["FwdWh"], b["FwdWh"]))
    return sorted(out, key=repr)


def test_meter_resets_with_a_minute_full_of_copies(spark):
    # Made-up readings: one minute holds thousands of copies of a retried insert,
    # a reset inside a minute, a reset across minutes, and a null serial.
    t0 = 1709251200.0
    base = [
        dict(sensor_id="m", TS=t0 + 1, TS_RECV=t0 + 1, srl=1.0, FwdWh=100.0),
        dict(sensor_id="m", TS=t0 + 2, TS_RECV=t0 + 2, srl=2.0, FwdWh=105.0),
        dict(sensor_id="m", TS=t0 + 3, TS_RECV=t0 + 3, srl=None, FwdWh=3.0),
        dict(sensor_id="m", TS=t0 + 59, TS_RECV=t0 + 70, srl=4.0, FwdWh=9.0),
        dict(sensor_id="m", TS=t0 + 61, TS_RECV=t0 + 61, srl=5.0, FwdWh=2.0),
        dict(sensor_id="m", TS=t0 + 125, TS_RECV=t0 + 126, srl=6.0, FwdWh=4.0),
        dict(sensor_id="n", TS=t0 + 5, TS_RECV=t0 + 5, srl=1.0, FwdWh=50.0),
        dict(sensor_id="n", TS=None, TS_RECV=t0 + 6, srl=2.0, FwdWh=1.0),
    ]
    rows = base + [dict(base[1])] * 3000
    df = spark.createDataFrame([tuple(r.get(c) for c in READINGS_COLUMNS) for r in rows], READINGS_SCHEMA)
    got = sorted((tuple(r) for r in meter_resets(df.repartition(5)).collect()), key=repr)
    assert got == brute_resets(rows)
    assert len(got) == 2


def test_target_dedup_keeps_one_whole_stored_row_per_key(spark):
    from meterflow.schema import ROLLUP_COLUMNS
    from meterflow.sources.tables import read_rollups

    path = data_dir("odd")
    stored = read_rollups(spark, f"{path}/minute_rollups.parquet")
    out = jobs.target_dedup(spark, path)
    rows: dict = {}
    for r in stored.collect():
        rows.setdefault((r.sensor_id, r.ts), []).append(tuple(r))
    got = out.collect()
    assert len(got) == len(rows)
    assert any(len(v) > 1 for v in rows.values())
    for r in got:
        copies = rows[(r.sensor_id, r.ts)]
        assert r.copies == len(copies)
        kept = tuple(r[c] for c in ROLLUP_COLUMNS)
        assert any(all((a is None and b is None) or a == b for a, b in zip(kept, c)) for c in copies)


def _window_rows(df):
    from meterflow.streaming.live import window_rows

    return {(r.sensor_id, r.ts): r for r in window_rows(df).collect()}


@pytest.mark.parametrize("name", ["kafka_live_rollup", "stream_watermark"])
def test_watermarked_rollups_emit_only_closed_windows_with_final_values(spark, name):
    from meterflow.operators.decode import decode_readings
    from meterflow.operators.slices import clock_plausible
    from meterflow.streaming import jobs as live
    from meterflow.streaming.live import windowed_rollup

    path = data_dir("sf0.01")
    if name == "kafka_live_rollup":
        feed = spark.read.parquet(f"{path}/feed_messages.parquet").where("topic = 'data'")
        source = decode_readings(feed, jobs._catalog(spark, path))
    else:
        source = jobs._readings(spark, path)
    trusted = clock_plausible(source.where("TS IS NOT NULL"))
    batch = _window_rows(windowed_rollup(trusted))
    emitted = _window_rows(getattr(live, name)(spark, path))
    assert emitted, "no window was emitted"
    newest = trusted.agg({"TS": "max"}).first()[0]
    for key, row in emitted.items():
        want = batch[key]
        for c in ("W", "VA", "srl", "TS_RECV", "FwdWh", "data_percent"):
            assert (row[c] is None and want[c] is None) or row[c] == pytest.approx(want[c])
    # Every window that closed before the newest reading's watermark is out.
    closed = {k for k in batch if k[1] + 60 <= newest - 600}
    assert closed <= set(emitted)


def test_microbatch_summary_accounts_for_every_valid_payload(spark):
    from meterflow.operators.decode import decode_payloads
    from meterflow.streaming import jobs as live

    path = data_dir("sf0.01")
    summary = live.microbatch_summary(spark, path).collect()
    payloads = decode_payloads(spark.read.parquet(f"{path}/feed_messages.parquet"))
    assert sum(r.payloads for r in summary) == payloads.count()
    total_w = sum(r.W * r.payloads for r in summary if r.W is not None)
    assert total_w / sum(r.payloads for r in summary) == pytest.approx(
        payloads.agg({"W": "avg"}).first()[0], rel=1e-2)


def test_console_sink_reads_the_whole_feed(spark):
    from meterflow.streaming import jobs as live

    path = data_dir("sf0.001")
    progress = live.console_sink(spark, path).collect()
    assert sum(r.input_rows for r in progress) == spark.read.parquet(f"{path}/feed_messages.parquet").count()


def test_rollup_drift_counts_altered_minutes(spark):
    from pyspark.sql import functions as F

    from meterflow.operators.reports import rollup_drift
    from meterflow.operators.rollup import rollup

    readings = jobs._readings(spark, data_dir("sf0.001"))
    fresh = rollup(readings)
    # A stored table made up for the test: the fresh rollup with W doubled on
    # the incomer's minutes and every row stored twice.
    altered = fresh.withColumn(
        "W", F.when(F.col("sensor_id") == "power_central_incomer", F.col("W") * 2).otherwise(F.col("W")))
    stored = altered.unionByName(fresh)
    got = {(r.sensor_id, r.day): (r.minutes, r.drifted) for r in rollup_drift(readings, stored).collect()}
    per_day = fresh.groupBy("sensor_id", F.date_from_unix_date(F.floor(F.col("ts") / 86400).cast("int")).alias("day")).count()
    incomer_w = {r.ts for r in fresh.where("sensor_id = 'power_central_incomer' AND W IS NOT NULL AND W <> 0").collect()}
    assert sum(m for m, _ in got.values()) == fresh.count()
    assert {k: m for k, (m, _) in got.items()} == {(r.sensor_id, r.day): r["count"] for r in per_day.collect()}
    assert sum(d for _, d in got.values()) == len(incomer_w)
