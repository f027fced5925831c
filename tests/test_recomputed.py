"""Jobs that keep state or follow moves, against plain Python over the same tables."""

import math
from bisect import bisect_right
from collections import defaultdict
from datetime import datetime, timedelta, timezone

import pyarrow.dataset as ds
import pytest

from conftest import data_dir
from frames import same, spark_rows
from meterflow import jobs
from meterflow.operators.catalog import catalog_records
from meterflow.streaming import jobs as live_jobs

FAMILIES = {1: "rish", 3: "sch", 5: "temp", 7: "dht"}


def table(folder, name):
    return ds.dataset(f"{data_dir(folder)}/{name}.parquet").to_table().to_pylist()


def order(r):
    return tuple((r[c] is not None, r[c] or 0.0) for c in ("TS", "TS_RECV", "srl"))


def roll(rows, seconds):
    """A few columns of the rollup of some readings, one for each kind of formula."""
    rows = sorted(rows, key=order)
    mean = {}
    for c in ("W", "VA"):
        values = [r[c] for r in rows if r[c] is not None]
        mean[c] = math.fsum(values) / len(values) if values else None
    rise = rows[-1]["FwdWh"] - rows[0]["FwdWh"] if None not in (rows[-1]["FwdWh"], rows[0]["FwdWh"]) else None
    return (mean["W"], mean["W"] / mean["VA"] if mean["W"] is not None and mean["VA"] else None, rows[-1]["TS_RECV"], rise, len(rows) / seconds * 100)


ROLLED = ["W", "PF", "TS_RECV", "delta_FwdWh", "data_percent"]


def as_rows(spark, rows, schema):
    return spark_rows(spark.createDataFrame(rows, schema))


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_levels_are_rollups_of_whole_periods(spark, folder):
    groups = defaultdict(list)
    for r in table(folder, "readings"):
        if r["TS"] is not None:
            at = datetime(1970, 1, 1, tzinfo=timezone.utc) + timedelta(seconds=math.floor(r["TS"]))
            day = at.replace(hour=0, minute=0, second=0)
            month = day.replace(day=1)
            after = (month + timedelta(days=32)).replace(day=1)
            for level, start, seconds in (("hour", at.replace(minute=0, second=0), 3600), ("day", day, 86400), ("month", month, (after - month).total_seconds())):
                groups[level, r["sensor_id"], start.timestamp(), seconds].append(r)
    want = [(level, sensor, ts, *roll(rows, seconds)) for (level, sensor, ts, seconds), rows in groups.items()]
    got = jobs.rollup_levels(spark, data_dir(folder)).select("level", "sensor_id", "ts", *ROLLED)
    assert same(spark_rows(got), as_rows(spark, want, got.schema))


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_hour_level_equals_the_hourly_rollup(spark, folder):
    hours = jobs.rollup_levels(spark, data_dir(folder)).where("level = 'hour'").drop("level")
    assert same(spark_rows(hours), spark_rows(jobs.hourly_rollup(spark, data_dir(folder)).select(*hours.columns)))


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_each_sensor_is_late_by_its_own_clock(spark, folder):
    by_sensor = defaultdict(list)
    for r in table(folder, "readings"):
        if r["TS"] is not None and r["TS"] - r["TS_RECV"] <= 600:
            by_sensor[r["sensor_id"]].append(r)
    want = []
    for sensor, rows in by_sensor.items():
        windows, clock = defaultdict(list), -math.inf
        rows.sort(key=lambda r: r["TS_RECV"])
        at = 0
        while at < len(rows):
            together = [r for r in rows[at:] if r["TS_RECV"] == rows[at]["TS_RECV"]] if at + 1 < len(rows) and rows[at + 1]["TS_RECV"] == rows[at]["TS_RECV"] else [rows[at]]
            for r in together:
                start = math.floor(r["TS"] / 60) * 60.0
                if start + 60 > clock - 600:
                    windows[start].append(r)
            clock = max([clock, *(r["TS"] for r in together)])
            at += len(together)
        want += [(sensor, start, *roll(held, 60)) for start, held in windows.items() if start + 60 <= clock - 600]
    got = live_jobs.sensor_watermark_rollup(spark, data_dir(folder)).selectExpr("sensor_id", "cast(unix_seconds(window.start) as double) start", *ROLLED)
    assert same(spark_rows(got), as_rows(spark, want, got.schema))


def accepted(spark, folder):
    """The complete catalog records in catalog order, with family and topic."""
    pages = spark.read.parquet(f"{data_dir(folder)}/sensor_pages.parquet")
    fetched = {r["page_id"]: r["fetched_at"].replace(tzinfo=timezone.utc).timestamp() for r in table(folder, "sensor_pages")}
    for r in catalog_records(pages).orderBy("page_id", "pos").collect():
        if None not in (r.sensor_id, r.location, r.channel, r.mac_id):
            family = FAMILIES.get(r.channel, "")
            yield r.sensor_id, r.location, family, f"data/{r.location}/{family}/{r.mac_id}", fetched[r.page_id]


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_energy_counts_where_the_meter_stood(spark, folder):
    records = defaultdict(list)
    for sensor, location, family, _, since in accepted(spark, folder):
        records[sensor].append((since, location, family))
    by_sensor = defaultdict(list)
    for r in table(folder, "readings"):
        if r["sensor_id"] in records and r["FwdWh"] is not None and r["TS"] is not None and r["TS"] - r["TS_RECV"] <= 600:
            by_sensor[r["sensor_id"]].append(r)
    parts = defaultdict(lambda: [0.0, set()])
    for sensor, rows in by_sensor.items():
        before = None
        for r in sorted(rows, key=order):
            known = [x for x in records[sensor] if x[0] <= r["TS"]]
            _, location, family = known[-1] if known else records[sensor][0]
            local = datetime(1970, 1, 1) + timedelta(seconds=math.floor(r["TS"]) + 19800)
            for key in ((location, family), (location, None), (None, None)):
                part = parts[(local.date().replace(day=1), *key)]
                part[0] += max(r["FwdWh"] - before, 0.0) if before is not None else 0.0
                part[1].add(sensor)
            before = r["FwdWh"]
    got = jobs.site_energy_statement(spark, data_dir(folder))
    want = [(*key, round(energy, 6), len(sensors)) for key, (energy, sensors) in parts.items()]
    rounded = got.selectExpr("month", "location", "family", "round(energy_wh, 6) energy_wh", "sensors")
    assert same(spark_rows(rounded), as_rows(spark, want, got.schema))


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_lost_inserts_are_reported_once(spark, folder):
    current = {sensor: topic for sensor, _, _, topic, _ in accepted(spark, folder)}
    sensors = defaultdict(list)
    for sensor, topic in current.items():
        sensors[topic].append(sensor)
    readings, stored = table(folder, "readings"), defaultdict(list)
    for r in readings:
        stored[r["sensor_id"], r["TS"]].append(r["TS_RECV"])
    for times in stored.values():
        times.sort()
    feed = table(folder, "feed_messages")
    arrival = [math.floor(m["timestamp"].replace(tzinfo=timezone.utc).timestamp() * 1000 + 1e-3) / 1000 for m in feed]
    ends = min(max(arrival), max(r["TS_RECV"] for r in readings))
    want = set()
    for m, at in zip(feed, arrival):
        fields = (m["value"] or b"").decode().split(",")
        try:
            values = [float(f) for f in fields]
        except ValueError:
            continue
        if len(values) != 35 or m["key"] is None or at + 600 >= ends:
            continue
        for sensor in sensors.get(m["key"].decode(), ()):
            times = stored.get((sensor, values[1]), [])
            near = bisect_right(times, at + 600)
            if not near or times[near - 1] < at - 600:
                want.add((m["topic"], m["partition"], m["offset"], sensor, values[1], at))
    got = live_jobs.lost_insert_alerts(spark, data_dir(folder))
    assert same(spark_rows(got), as_rows(spark, sorted(want), got.schema))
