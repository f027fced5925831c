"""Cleaning and archiving raw readings, against plain Python over the same tables."""

import math
from collections import Counter, defaultdict

import pyarrow.dataset as ds
import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from meterflow import jobs
from meterflow.plans import archive, cleaning
from meterflow.schema import READINGS_COLUMNS, READINGS_SCHEMA

T0 = 1709251200.0


def readings_of(folder):
    rows = ds.dataset(f"{data_dir(folder)}/readings.parquet").to_table(columns=READINGS_COLUMNS).to_pylist()
    return [tuple(r[c] for c in READINGS_COLUMNS) for r in rows]


def rows_of(frame):
    return Counter(tuple(r) for r in frame.select(*READINGS_COLUMNS).collect())


def reading(sensor, serial, time, received, power=1.0):
    """A made-up reading; all other columns are null."""
    return tuple({"sensor_id": sensor, "srl": serial, "TS": time, "TS_RECV": received, "W": power}.get(c) for c in READINGS_COLUMNS)


def cleaned(rows, ids):
    """The distinct good or repaired readings, by a search through each sensor's rows."""
    alike = defaultdict(list)
    for i in ids:
        alike[i.strip().lower()].append(i)
    known = []
    for r in rows:
        same = alike[r[0].strip().lower()]
        if r[0] in ids or len(same) == 1:
            known.append((r[0] if r[0] in ids else same[0], *r[1:]))
    out, good, lost = set(), defaultdict(list), []
    for r in known:
        _, received, serial, time = r[:4]
        if time is not None and time - received <= 600:
            out.add(r)
            if serial is not None:
                good[r[0]].append((serial, time))
        elif serial is not None:
            lost.append(r)
    for r in lost:
        before = max((g for g in good[r[0]] if g[0] < r[2]), default=None)
        after = min((g for g in good[r[0]] if g[0] > r[2]), default=None)
        if before and after and 0 <= after[1] - before[1] <= 60:
            time = before[1] + (after[1] - before[1]) * (r[2] - before[0]) / (after[0] - before[0])
            if time - r[1] <= 600:
                out.add((*r[:3], time, *r[4:]))
    return out


def near(rows):
    """Rows in a fixed order with times to the microsecond."""
    return Counter((*r[:3], round(r[3], 5), *r[4:]) for r in rows)


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_cleaning_matches_a_search(spark, folder):
    ids = {r.sensor_id for r in jobs.catalog_load(spark, data_dir(folder)).collect()}
    assert near(rows_of(jobs.readings_clean(spark, data_dir(folder))).elements()) == near(cleaned(readings_of(folder), ids))


def test_cleaning_repairs_what_is_clear_and_sets_the_rest_aside(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(cleaning, "SERIALS", 4)
    rows = [reading("a", float(i), T0 + i, T0 + i) for i in range(40) if i not in (7, 8, 9, 10, 11, 12, 30)]
    rows += [reading(" A ", 9.0, None, T0 + 9), reading("a", 30.0, T0 * 2, T0 + 30), reading("a", 30.0, T0 * 2, T0 + 30)]
    aside = [reading("a", None, None, T0), reading("a", 99.0, None, T0), reading("B", 1.0, T0, T0), reading("none", 1.0, T0, T0)]
    sensors = spark.createDataFrame([("a",), ("b",), ("b ",)], "sensor_id string")
    got = cleaning.clean_readings(spark, spark.createDataFrame(rows + aside, READINGS_SCHEMA), sensors, str(tmp_path / "one"))
    want = {(r.srl, r.TS) for r in got.collect()}
    assert got.count() == 35 and {(9.0, T0 + 9), (30.0, T0 + 30)} <= want
    reasons = Counter(r.reason for r in spark.read.parquet(str(tmp_path / "one/quarantine")).collect())
    assert reasons == {"no serial number": 1, "no neighbour": 1, "unknown sensor": 2}
    again = cleaning.clean_readings(spark, got, sensors, str(tmp_path / "two"))
    assert rows_of(again) == rows_of(got)


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_archive_holds_the_old_minutes_that_are_rolled_up(spark, folder):
    rows = readings_of(folder)
    stored = defaultdict(float)
    path = jobs._working_target(spark, data_dir(folder), "expected-rollups")
    frame = jobs._readings(spark, data_dir(folder))
    newest = max(r[1] for r in rows)
    jobs.backfill.sensor_backfill(spark, frame, path, end=newest)
    for r in jobs.target.read_table(spark, path).collect():
        stored[r.sensor_id, r.ts] = max(stored[r.sensor_id, r.ts], r.data_percent or 0.0)
    minutes = defaultdict(list)
    for r in rows:
        if r[3] is not None:
            minutes[r[0], math.floor(r[3] / 60) * 60.0].append(r)
    want = Counter(r for key, own in minutes.items() for r in own
                   if max(r[1] for r in own) < newest - 30 * 86400 and stored.get(key, -1) >= len(own) / 60 * 100 - 1e-6)
    assert want and rows_of(jobs.readings_archive(spark, data_dir(folder))) == want


def test_a_stopped_archive_run_is_finished_by_the_next(spark, tmp_path, monkeypatch):
    live, old = str(tmp_path / "live"), str(tmp_path / "archive")
    rows = [reading("a", float(i), T0 + i * 3600, T0 + i * 3600) for i in range(24 * 40)] + [reading("a", 1.0, T0 + 3600, T0 + 3600), reading("b", 1.0, None, T0)]
    readings = spark.createDataFrame(rows, READINGS_SCHEMA)
    archive.write_live(readings, live)
    rollups = jobs.table_rollup.__globals__["rollup"].rollup(readings)
    close = archive.RunLog.close
    monkeypatch.setattr(archive.RunLog, "close", lambda *_: 1 / 0)
    with pytest.raises(ZeroDivisionError):
        archive.archive_readings(spark, live, old, rollups)
    monkeypatch.setattr(archive.RunLog, "close", close)
    late = reading("a", 5.0, T0 + 5, T0 + 41 * 86400)
    archive.write_live(spark.createDataFrame([late], READINGS_SCHEMA), live)
    archive.archive_readings(spark, live, old, rollups, age_days=31.1)
    both = rows_of(spark.read.parquet(old)) + rows_of(spark.read.parquet(live))
    assert both == Counter([*rows, late])
    assert late in rows_of(spark.read.parquet(live)) and spark.read.parquet(old).where(F.col("sensor_id") == "a").count() > 200
    assert archive.archive_readings(spark, live, old, rollups, age_days=31.1).isEmpty()
