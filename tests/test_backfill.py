"""Backfill laws: reruns add nothing, split and chunked runs equal one run,
and a run interrupted between its log entries is finished by the next run."""

import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from frames import same, spark_rows
from meterflow.__main__ import main
from meterflow.plans import backfill, compaction, target
from meterflow.operators.resume import from_resume_points
from meterflow.plans.backfill import RunLog, default_log
from meterflow.sources.files import TableInUse, sole_writer
from meterflow.sources.readings import read_readings
from meterflow.sources.tables import read_rollups
from meterflow.workspace import new_run_dir


@pytest.fixture(scope="module")
def tables(spark):
    folder = data_dir("sf0.001")
    readings = read_readings(spark, f"{folder}/readings.parquet")
    stored = read_rollups(spark, f"{folder}/minute_rollups.parquet")
    end = readings.agg(F.max("TS_RECV")).first()[0]
    return readings, stored, end


def fresh_target(spark, stored, name):
    path = new_run_dir(spark, name)
    target.create_table(spark, stored, path)
    return path


def content(spark, path):
    return spark_rows(target.read_table(spark, path))


def test_rerun_appends_nothing(spark, tables):
    readings, stored, end = tables
    path = fresh_target(spark, stored, "rerun")
    first = backfill.table_backfill(spark, readings, path, end)
    assert first.count() > 0
    assert backfill.table_backfill(spark, readings, path, end).count() == 0
    assert target.read_table(spark, path).count() == stored.count() + first.count()


def test_split_run_equals_one_run(spark, tables):
    readings, stored, end = tables
    one = fresh_target(spark, stored, "one")
    backfill.table_backfill(spark, readings, one, end)
    two = fresh_target(spark, stored, "two")
    start = backfill.resume_from(spark, readings, two)
    middle = start + (end - start) / 2
    backfill.table_backfill(spark, readings, two, middle)
    backfill.table_backfill(spark, readings, two, end)
    assert same(content(spark, one), content(spark, two))


@pytest.mark.parametrize("chunk", [3600.0, 86400.0, 30 * 86400.0])
def test_catch_up_equals_one_run(spark, tables, chunk):
    readings, stored, end = tables
    one = fresh_target(spark, stored, "catch-one")
    expected = spark_rows(backfill.table_backfill(spark, readings, one, end))
    chunked = fresh_target(spark, stored, "catch-chunked")
    got = spark_rows(backfill.backfill_catch_up(spark, readings, chunked, end, chunk=chunk))
    assert same(got, expected)
    assert same(content(spark, one), content(spark, chunked))


def test_interrupted_run_is_finished_without_repeats(spark, tables):
    readings, stored, end = tables
    clean = fresh_target(spark, stored, "clean")
    backfill.table_backfill(spark, readings, clean, end)
    broken = fresh_target(spark, stored, "broken")
    start = backfill.resume_from(spark, readings, broken)
    stop = backfill.bucket_end(end)
    log = RunLog(spark, default_log(broken))
    log.open(start, stop)
    partial = target.rollup_range(readings, start, stop)
    some = partial.where(F.col("sensor_id") == partial.select(F.min("sensor_id")).first()[0])
    target.write_table(some, broken, mode="append")
    # The next run finds the open entry, appends only the missing keys, then resumes.
    backfill.table_backfill(spark, readings, broken, end)
    assert content(spark, broken) == content(spark, clean)
    assert log.pending() == []


def test_sensor_backfill_rerun_appends_nothing(spark, tables):
    readings, stored, end = tables
    path = fresh_target(spark, stored, "sensors")
    rows = backfill.sensor_backfill(spark, readings, path, end)
    assert rows.count() > 0
    assert backfill.sensor_backfill(spark, readings, path, end).count() == 0
    keys = target.read_table(spark, path).groupBy("sensor_id", "ts").count()
    stored_dups = stored.groupBy("sensor_id", "ts").count().where("count > 1").count()
    assert keys.where("count > 1").count() == stored_dups


def test_upsert_is_idempotent(spark, tables):
    readings, stored, end = tables
    path = fresh_target(spark, stored, "upsert")
    fresh = target.rollup_range(readings, 0, end + 60)
    target.upsert(spark, path, fresh)
    once = content(spark, path)
    target.upsert(spark, path, fresh)
    assert content(spark, path) == once


def test_append_new_skips_stored_keys(spark, tables):
    readings, stored, end = tables
    path = fresh_target(spark, stored, "append")
    fresh = target.rollup_range(readings, 0, end + 60)
    target.append_new(spark, path, fresh)
    once = content(spark, path)
    assert target.append_new(spark, path, fresh).count() == 0
    assert content(spark, path) == once


def test_interrupted_catch_up_is_finished_without_gaps_or_repeats(spark, tables):
    readings, stored, end = tables
    clean = fresh_target(spark, stored, "catch-clean")
    backfill.table_backfill(spark, readings, clean, end)
    broken = fresh_target(spark, stored, "catch-broken")
    start = backfill.resume_from(spark, readings, broken)
    stop = backfill.bucket_end(end)
    log = RunLog(spark, default_log(broken))
    staged = new_run_dir(spark, "catch-staged")
    target.write_table(target.rollup_range(readings, start, stop), staged, mode="overwrite")
    log.open(start, stop, staged=staged)
    # Only the first day of the backlog made it into the target before the stop.
    first_day = target.read_table(spark, staged).where(F.col("ts") < start + 86400)
    target.write_table(first_day, broken, mode="append")
    backfill.backfill_catch_up(spark, readings, broken, end)
    assert same(content(spark, broken), content(spark, clean))
    assert log.pending() == []


def test_catch_up_stopped_in_its_second_stage_keeps_the_first(spark, tables, monkeypatch):
    readings, stored, end = tables
    clean = fresh_target(spark, stored, "stages-clean")
    backfill.table_backfill(spark, readings, clean, end)
    broken = fresh_target(spark, stored, "stages-broken")
    stages = []

    def stop_in_the_second(readings, lo, hi, spec):
        stages.append(lo)
        if len(stages) > 1:
            raise InterruptedError
        return target.rollup_range(readings, lo, hi, spec)

    with monkeypatch.context() as m:
        m.setattr(backfill, "rollup_range", stop_in_the_second)
        with pytest.raises(InterruptedError):
            backfill.backfill_catch_up(spark, readings, broken, end, chunks_at_once=20)
    assert target.read_table(spark, broken).count() > stored.count()
    assert backfill.resume_from(spark, readings, broken) <= stages[1]
    backfill.backfill_catch_up(spark, readings, broken, end, chunks_at_once=20)
    assert same(content(spark, broken), content(spark, clean))


def test_a_range_rolls_up_whole_minutes(spark, tables):
    readings, _, end = tables
    lo, hi = end - 20 * 86400 + 7, end - 86400 + 31.5
    whole = target.rollup_range(readings, 0, end + 60).where((F.col("ts") >= lo) & (F.col("ts") < hi))
    assert same(spark_rows(target.rollup_range(readings, lo, hi)), spark_rows(whole))


def test_command_updates_a_table_in_place_once(spark, tables):
    readings, stored, end = tables
    source = f"{data_dir('sf0.001')}/readings.parquet"
    one, two = (fresh_target(spark, stored, name) for name in ("own-one", "own-two"))
    main(["backfill", source, one])
    assert target.read_table(spark, one).count() > stored.count()
    main(["backfill", source, two, "--end", str(end - 40 * 86400)])
    for _ in range(2):
        main(["backfill", source, two, "--formulas", "SCH_3"])
        assert same(content(spark, two), content(spark, one))


def test_command_leaves_a_table_alone_on_errors_and_while_it_is_in_use(spark, tables):
    _, stored, _ = tables
    source = f"{data_dir('sf0.001')}/readings.parquet"
    path = fresh_target(spark, stored, "own-held")
    with pytest.raises(KeyError):
        main(["backfill", source, path, "--formulas", "none"])
    with sole_writer(spark, path), pytest.raises(TableInUse):
        main(["backfill", source, path])
    assert target.read_table(spark, path).count() == stored.count()
    sensor = spark.read.parquet(source).groupBy("sensor_id").count().orderBy(F.desc("count")).first()[0]
    main(["backfill", source, path, "--sensor", sensor])
    added = target.read_table(spark, path).exceptAll(stored.select(*target.ROLLUP_COLUMNS))
    assert {r[0] for r in added.select("sensor_id").distinct().collect()} == {sensor}


def test_sensor_backfill_bounds_its_scan(spark, tables):
    readings, _, end = tables
    points = spark.createDataFrame([("a", 1709300000.0), ("b", 1709400000.0)], "sensor_id string, start_ts double")
    plan = from_resume_points(readings, points, end)._jdf.queryExecution().executedPlan().toString()
    assert "GreaterThanOrEqual(TS,1.7093E9)" in plan


@pytest.mark.parametrize("stopped", [False, True])
def test_a_compacted_log_still_knows_unfinished_runs(spark, stopped, monkeypatch):
    log = RunLog(spark, new_run_dir(spark, "log"))
    for n in range(4):
        log.close(log.open(n, n + 1))
    unfinished = log.open(4, 5)
    with monkeypatch.context() as m:
        if stopped:  # once the copy is whole, and with the log itself half deleted
            m.setattr(compaction, "finish_compaction", lambda *a: None)
        log.compact()
    if stopped:
        spark.read.parquet(log.path).limit(0).write.mode("overwrite").parquet(f"{log.path}-empty")
        spark.read.parquet(f"{log.path}-empty").write.mode("overwrite").parquet(log.path)
    assert [r.run_id for r in log.pending()] == [unfinished]
    assert len(spark.read.parquet(log.path).inputFiles()) == 1
    log.close(unfinished)
    assert log.pending() == []
