"""Resumable backfills of the rollup table.

A backfill reads where the target left off (see
:mod:`meterflow.operators.resume`), rolls up every bucket from there to an end
time in one job, and appends the rows.  Buckets before the resume point are
never revisited, so readings that arrive after their bucket was written are
left to :func:`meterflow.plans.target.late_minutes`.

Crash safety comes from a run log beside the target: a run records its range
before appending and marks it done afterwards.  A run that died in between is
replayed at the start of the next one: its range is recomputed and only the
keys the target lacks are appended, so no bucket is lost or stored twice.
"""

from __future__ import annotations

import math
import time
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from meterflow.operators.joins import join_dimension
from meterflow.operators.resume import DEFAULT_BASE, from_resume_points, open_resume_points
from meterflow.operators.rollup import rollup
from meterflow.operators.slices import time_slice
from meterflow.plans.compaction import compact, finish_compaction
from meterflow.plans.target import (
    DAY,
    KEY,
    finish_merge,
    in_days_of,
    read_table,
    read_with_days,
    rollup_range,
    write_table,
)
from meterflow.sources.files import partition_values, path_exists, sole_writer
from meterflow.sources.readings import read_readings
from meterflow.spec import METER_SPEC, RollupSpec, spec_for
from meterflow.workspace import discard

_LOG_SCHEMA = StructType([
    StructField("run_id", StringType(), False),
    StructField("state", StringType(), False),
    StructField("lo", DoubleType(), True),
    StructField("hi", DoubleType(), True),
    StructField("points", StringType(), True),
    StructField("staged", StringType(), True),
    StructField("at", DoubleType(), False),
])


def bucket_end(end: float, width: int = 60) -> float:
    """The exclusive upper bucket bound of an end time: ceil(end / width) * width."""
    return float(math.ceil(end / width) * width)


class RunLog:
    """Open and done markers of backfill runs, stored as a small Parquet table."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def _append(self, run_id: str, state: str, lo=None, hi=None, points=None, staged=None) -> None:
        # One row built as a JVM-side plan: no Python rows to serialise.
        values = (run_id, state, lo, hi, points, staged, time.time())
        row = self.spark.range(1).select(
            *[F.lit(v).cast(f.dataType).alias(f.name) for v, f in zip(values, _LOG_SCHEMA.fields)]
        )
        row.write.mode("append").parquet(self.path)

    def open(self, lo: float | None, hi: float, points: str | None = None, staged: str | None = None) -> str:
        """Record a run's range, its per-sensor resume points or its staged rows."""
        run_id = uuid.uuid4().hex
        self._append(run_id, "open", lo, hi, points, staged)
        return run_id

    def close(self, run_id: str) -> None:
        self._append(run_id, "done")

    def pending(self) -> list:
        """Runs that were opened and never marked done (a handful of rows)."""
        finish_compaction(self.spark, self.path, _LOG_SCHEMA)
        if not path_exists(self.spark, self.path):
            return []
        log = self.spark.read.schema(_LOG_SCHEMA).parquet(self.path)
        done = log.where(F.col("state") == "done").select("run_id")
        return (log.where(F.col("state") == "open").join(done, "run_id", "left_anti")
                .orderBy("at").collect())

    def compact(self) -> None:
        """Store the log in fewer files, while no run is active."""
        compact(self.spark, self.path, _LOG_SCHEMA)


def default_log(target: str) -> str:
    return target.rstrip("/") + ".runs"


def _append_missing(spark: SparkSession, target: str, rows: DataFrame) -> None:
    # Append only keys the target lacks; used when replaying an interrupted run.
    if path_exists(spark, target):
        existing = in_days_of(read_with_days(spark, target), rows).select(*KEY)
        rows = rows.join(existing, KEY, "left_anti")
    write_table(rows, target, mode="append")


def _run_rows(spark: SparkSession, readings: DataFrame, run, spec: RollupSpec) -> DataFrame:
    if run["staged"]:
        return read_table(spark, run["staged"])
    if run["points"]:
        points = spark.read.parquet(run["points"])
        return rollup(from_resume_points(readings, points, run["hi"]), spec)
    return rollup_range(readings, run["lo"], run["hi"], spec)


def recover(spark: SparkSession, readings: DataFrame, target: str, log: RunLog,
            spec: RollupSpec = METER_SPEC) -> int:
    """Finish runs that stopped between opening and closing; returns how many."""
    pending = log.pending()
    for run in pending:
        _append_missing(spark, target, _run_rows(spark, readings, run, spec))
        log.close(run["run_id"])
    return len(pending)


def newest_bucket(spark: SparkSession, target: str) -> float | None:
    """The target's greatest ``ts``, reading only its newest day partition.

    The days come from the names of the partition folders; only the newest
    day's files are then scanned, so the cost does not grow with the table.
    """
    for day in sorted((int(d) for d in partition_values(spark, target, DAY) if d.lstrip("-").isdigit()), reverse=True):
        newest = read_with_days(spark, target).where(F.col(DAY) == F.lit(day)).agg(F.max("ts")).first()[0]
        if newest is not None:
            return newest
    return None


def resume_from(spark: SparkSession, readings: DataFrame, target: str, base: float = DEFAULT_BASE,
                width: int = 60) -> float:
    """Where a whole-table backfill resumes (the resume rule; one or two small jobs)."""
    tmax = newest_bucket(spark, target)
    tmax = 0.0 if tmax is None else float(tmax)
    if tmax >= base:
        return tmax + width
    smin = readings.agg(F.min("TS")).first()[0]
    smin = 0.0 if smin is None else float(smin)
    return float(math.floor(max(smin, base) / width) * width)


def _append_run(spark: SparkSession, readings: DataFrame, target: str, log: RunLog, lo: float, hi: float,
                spec: RollupSpec) -> None:
    run_id = log.open(lo, hi)
    write_table(rollup_range(readings, lo, hi, spec), target, mode="append")
    log.close(run_id)


def table_backfill(spark: SparkSession, readings: DataFrame, target: str, end: float,
                   base: float = DEFAULT_BASE, spec: RollupSpec = METER_SPEC,
                   log_path: str | None = None) -> DataFrame:
    """Roll up every bucket from the target's resume point to ``end`` and append it.

    All buckets are computed by one aggregate and written by one job, however
    many there are.  Returns the appended rows (read back from the target).
    A rerun with the same end appends nothing.
    """
    log = RunLog(spark, log_path or default_log(target))
    recover(spark, readings, target, log, spec)
    start = resume_from(spark, readings, target, base, spec.width)
    stop = bucket_end(end, spec.width)
    if start < stop:
        _append_run(spark, readings, target, log, start, stop, spec)
    return _appended(spark, target, start, stop)


def _appended(spark: SparkSession, target: str, lo: float, hi: float) -> DataFrame:
    # The rows of [lo, hi), reading only the day partitions that range covers.
    rows = read_with_days(spark, target)
    days = (F.col(DAY) >= F.lit(int(lo // 86400))) & (F.col(DAY) <= F.lit(int(hi // 86400)))
    in_range = (F.col("ts") >= F.lit(lo)) & (F.col("ts") < F.lit(hi))
    return rows.where(days & in_range).drop(DAY)


def backfill_catch_up(spark: SparkSession, readings: DataFrame, target: str, end: float,
                      chunk: float = 86400.0, base: float = DEFAULT_BASE,
                      spec: RollupSpec = METER_SPEC, log_path: str | None = None,
                      chunks_at_once: int = 64) -> DataFrame:
    """Catch up a long backlog in bounded runs of ``chunk`` seconds each.

    Up to ``chunks_at_once`` chunks are rolled up together, by one scan of
    their time range and one aggregate, into a staged table partitioned by
    day; then each run appends one chunk of it to the target, in order, before
    the next starts.  The next chunks are staged from the later of the
    target's resume point by then and the previous run's end.  Stretches
    without readings are passed over.  A stop part-way keeps what was
    appended, and the next call appends the staged rows the target lacks.  The
    result equals :func:`table_backfill` for the same end, whatever the chunk
    length.
    """
    width = spec.width
    step = float(math.ceil(chunk / width) * width)
    if step <= 0:
        raise ValueError("chunk length must be positive")
    log = RunLog(spark, log_path or default_log(target))
    recover(spark, readings, target, log, spec)
    stop = bucket_end(end, width)
    first = at = resume_from(spark, readings, target, base, width)
    while at < stop:
        due = time_slice(readings, at, stop, spec.time).agg(F.min(spec.time)).first()[0]
        if due is None:
            break
        at += (due - at) // step * step
        end_of_stage = min(at + chunks_at_once * step, stop)
        _append_in_chunks(spark, readings, target, log, at, end_of_stage, step, spec)
        at = max(end_of_stage, resume_from(spark, readings, target, base, width))
    return _appended(spark, target, first, stop)


def _append_in_chunks(spark: SparkSession, readings: DataFrame, target: str, log: RunLog, first: float, stop: float,
                      step: float, spec: RollupSpec) -> None:
    """Roll up the buckets of ``[first, stop)`` together and append them ``step`` seconds at a time."""
    staged_dir = log.path.rstrip("/") + f".stage-{uuid.uuid4().hex[:12]}"
    write_table(rollup_range(readings, first, stop, spec), staged_dir, mode="overwrite")
    run_id = log.open(first, stop, staged=staged_dir)
    staged = read_with_days(spark, staged_dir)
    idx = F.floor((F.col("ts") - F.lit(first)) / F.lit(step)).cast("bigint")
    busy = sorted(r[0] for r in staged.select(idx.alias("i")).distinct().collect())
    for i in busy:
        lo, hi = first + i * step, min(first + (i + 1) * step, stop)
        days = (F.col(DAY) >= F.lit(int(lo // 86400))) & (F.col(DAY) <= F.lit(int(hi // 86400)))
        part = staged.where(days & (F.col("ts") >= F.lit(lo)) & (F.col("ts") < F.lit(hi)))
        write_table(part, target, mode="append", rebalance=False)
    log.close(run_id)
    discard(spark, staged_dir)


def sensor_backfill(spark: SparkSession, readings: DataFrame, target: str, end: float,
                    sensors: list[str] | None = None, base: float = DEFAULT_BASE,
                    spec: RollupSpec = METER_SPEC, log_path: str | None = None) -> DataFrame:
    """Backfill many sensors into one table, each from its own resume point.

    Resume points are one small per-sensor table joined to the readings, so
    all sensors are rolled up by the same single aggregate and append.
    """
    log = RunLog(spark, log_path or default_log(target))
    recover(spark, readings, target, log, spec)
    source = readings if sensors is None else readings.where(F.col("sensor_id").isin(list(sensors)))
    current = read_table(spark, target)
    points_dir = log.path.rstrip("/") + f".points-{uuid.uuid4().hex[:12]}"
    open_resume_points(source, current, base, spec.width).write.parquet(points_dir)
    points = spark.read.parquet(points_dir)
    stop = bucket_end(end, spec.width)
    rows = rollup(from_resume_points(source, points, stop), spec)
    run_id = log.open(None, stop, points_dir)
    write_table(rows, target, mode="append")
    log.close(run_id)
    earliest = points.agg(F.min("start_ts")).first()[0]
    if earliest is None or earliest >= stop:
        return read_table(spark, target).where(F.lit(False))
    appended = join_dimension(_appended(spark, target, float(earliest), stop), points, "sensor_id")
    return appended.where(F.col("ts") >= F.col("start_ts")).drop("start_ts")


def update_table(spark: SparkSession, source: str, target: str, end: float | None = None,
                 sensors: list[str] | None = None, formulas: str = METER_SPEC.name) -> None:
    """Bring the rollup table at ``target`` up to date with the readings at ``source``, in place.

    Without ``end``, the newest arrival ends the run.  With ``sensors``, each
    of them resumes on its own.  The arguments are checked before anything is
    written, and only one run at a time may write to a table.
    """
    spec = spec_for(formulas)
    readings = read_readings(spark, source)
    try:
        read_with_days(spark, target)
    except AnalysisException as exc:
        raise ValueError(f"{target} is not partitioned by {DAY}; meterflow.plans.target.create_table writes such a table") from exc
    if end is None:
        end = readings.agg(F.max("TS_RECV")).first()[0] or 0.0
    with sole_writer(spark, target):
        finish_merge(spark, target)
        if sensors:
            sensor_backfill(spark, readings, target, end, sensors, spec=spec)
        else:
            table_backfill(spark, readings, target, end, spec=spec)


__all__ = [
    "RunLog",
    "backfill_catch_up",
    "bucket_end",
    "recover",
    "resume_from",
    "sensor_backfill",
    "table_backfill",
    "update_table",
]
