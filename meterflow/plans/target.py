"""The rollup table as a maintained target: append, upsert, clean and rebuild.

The table is Parquet partitioned by ``day``, the UTC day of ``ts`` counted
from the epoch.  Every change that replaces rows rewrites only the days it
touches: the merged days are first written to a staging folder (cutting the
lineage back to the table being replaced), then swapped in with a dynamic
partition overwrite.  A swap that was cut short is redone from its merged copy,
which lies beside the table, before the next change reads it.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterflow.operators.reports import has_legacy_counters
from meterflow.operators.rollup import rollup
from meterflow.operators.slices import time_slice
from meterflow.schema import ROLLUP_COLUMNS, ROLLUP_SCHEMA
from meterflow.sources.files import path_exists
from meterflow.spec import METER_SPEC, RollupSpec
from meterflow.workspace import discard, new_run_dir

KEY = ["sensor_id", "ts"]
DAY = "day"


def _day(ts) -> "F.Column":
    # Days since the epoch: an integer partition value that reads back as int.
    return F.floor(F.col(ts) / F.lit(86400.0)).cast("int")


def _with_day(df: DataFrame) -> DataFrame:
    return df.select(*ROLLUP_COLUMNS).withColumn(DAY, _day("ts"))


def write_table(df: DataFrame, path: str, mode: str = "append", rebalance: bool = True) -> None:
    """Write rollup rows to a day-partitioned table.

    Rows are rebalanced on the day first, so each day is written by a few
    tasks in files of a sensible size (adaptive execution splits a heavy day
    and merges light ones) instead of every task writing a sliver of every
    day it happens to hold.  Rows that already come from a table written
    this way are passed with ``rebalance=False`` and keep their layout.
    """
    rows = _with_day(df)
    if rebalance:
        rows = rows.hint("rebalance", DAY)
    rows.write.mode(mode).partitionBy(DAY).parquet(path)


def read_table(spark: SparkSession, path: str) -> DataFrame:
    """The rollup rows of a day-partitioned table (empty if it does not exist yet)."""
    try:
        df = spark.read.parquet(path)
    except Exception as exc:
        if "PATH_NOT_FOUND" in str(exc) or "UNABLE_TO_INFER_SCHEMA" in str(exc):
            return spark.createDataFrame([], ROLLUP_SCHEMA)
        raise
    return df.select(*ROLLUP_COLUMNS)


def create_table(spark: SparkSession, rows: DataFrame, path: str) -> None:
    """Create (or replace) a rollup table holding ``rows``."""
    write_table(rows, path, mode="overwrite")


def in_days_of(stored: DataFrame, rows: DataFrame) -> DataFrame:
    """The ``stored`` rows in the day partitions that rollup ``rows`` fall in.

    The days are a few integers, so they are named in the filter and the scan
    opens no other partition.
    """
    days = [d for (d,) in rows.select(_day("ts").alias(DAY)).distinct().collect()]
    return stored.where(F.col(DAY).isin(days))


def _merge_dir(target: str) -> str:
    return f"{target.rstrip('/')}.merge"


def _swap(spark: SparkSession, target: str) -> None:
    (read_with_days(spark, _merge_dir(target)).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy(DAY).parquet(target))
    # An empty merged copy says that no swap is open.
    write_table(spark.createDataFrame([], ROLLUP_SCHEMA), _merge_dir(target), mode="overwrite")


def finish_merge(spark: SparkSession, target: str) -> None:
    """Redo the swap of a merge that stopped after its merged copy was complete."""
    if path_exists(spark, f"{_merge_dir(target)}/_SUCCESS") and not read_with_days(spark, _merge_dir(target)).isEmpty():
        _swap(spark, target)


def _replace_days(spark: SparkSession, target: str, merged: DataFrame) -> None:
    write_table(merged, _merge_dir(target), mode="overwrite")
    _swap(spark, target)


def upsert(spark: SparkSession, target: str, new_rows: DataFrame) -> None:
    """Replace the target's rows for every (sensor_id, ts) in ``new_rows``, add the rest.

    Rows of other keys in the touched days are kept as they are, repeats too.
    """
    finish_merge(spark, target)
    staged_dir = new_run_dir(spark, "upsert-input")
    write_table(new_rows, staged_dir, mode="overwrite")
    fresh = read_table(spark, staged_dir)
    if not path_exists(spark, target):
        _replace_days(spark, target, fresh)
    else:
        current = in_days_of(read_with_days(spark, target), fresh)
        kept = current.select(*ROLLUP_COLUMNS).join(fresh.select(*KEY), KEY, "left_anti")
        _replace_days(spark, target, kept.unionByName(fresh))
    discard(spark, staged_dir)


def append_new(spark: SparkSession, target: str, new_rows: DataFrame) -> DataFrame:
    """Append the rows whose (sensor_id, ts) the target does not hold yet.

    Only the days the new rows fall in are read for the key check.  Returns
    the rows actually appended, read back from their staged copy.
    """
    finish_merge(spark, target)
    staged_dir = new_run_dir(spark, "append-input")
    write_table(new_rows, staged_dir, mode="overwrite")
    fresh = read_table(spark, staged_dir)
    if path_exists(spark, target):
        existing = in_days_of(read_with_days(spark, target), fresh).select(*KEY)
        fresh = fresh.join(existing, KEY, "left_anti")
    added_dir = new_run_dir(spark, "append-rows")
    write_table(fresh.select(*ROLLUP_COLUMNS), added_dir, mode="overwrite")
    discard(spark, staged_dir)
    added = read_table(spark, added_dir)
    write_table(added, target, mode="append")
    return added


def read_with_days(spark: SparkSession, path: str) -> DataFrame:
    """Rows of a rollup table with their ``day`` partition column.

    Joins and filters on ``day`` prune partitions; a table without files
    reads as empty.
    """
    if not path_exists(spark, path):
        return _with_day(spark.createDataFrame([], ROLLUP_SCHEMA))
    try:
        df = spark.read.parquet(path)
    except Exception as exc:
        if "UNABLE_TO_INFER_SCHEMA" in str(exc):
            return _with_day(spark.createDataFrame([], ROLLUP_SCHEMA))
        raise
    return df.select(*ROLLUP_COLUMNS, F.col(DAY).cast("int").alias(DAY))


def rollup_range(readings: DataFrame, lo: float, hi: float, spec: RollupSpec = METER_SPEC) -> DataFrame:
    """Rollup rows with ``lo <= ts < hi``, each over its whole bucket; only readings in these buckets are read."""
    first, end = (float(math.ceil(t / spec.width) * spec.width) for t in (lo, hi))
    return rollup(time_slice(readings, first, end, spec.time), spec)


def dedup_table(rollups: DataFrame) -> DataFrame:
    """One stored row per (sensor_id, ts), taken whole, with its number of copies.

    ``first`` of every column in one hash aggregate keeps the values of a
    single stored row: all columns are taken from the same first input row.
    """
    others = [c for c in ROLLUP_COLUMNS if c not in KEY]
    agg = rollups.groupBy(*KEY).agg(
        *[F.first(c).alias(c) for c in others], F.count(F.lit(1)).alias("copies")
    )
    return agg.select(*ROLLUP_COLUMNS, "copies")


def _bucket(spec: RollupSpec) -> "F.Column":
    return (F.floor(F.col(spec.time) / spec.width) * spec.width).cast("double")


def late_minutes(readings: DataFrame, rollups: DataFrame, cutoff: float, spec: RollupSpec = METER_SPEC) -> DataFrame:
    """Stored (sensor_id, ts) keys that received readings after ``cutoff``."""
    late = (readings.where(F.col(spec.time).isNotNull() & (F.col("TS_RECV") > F.lit(float(cutoff))))
            .select(F.col(spec.key).alias("sensor_id"), _bucket(spec).alias("ts")).distinct())
    stored = rollups.select("sensor_id", F.col("ts").cast("double").alias("ts")).distinct()
    return late.join(stored, KEY, "left_semi")


def rebuild_minutes(readings: DataFrame, keys: DataFrame, spec: RollupSpec = METER_SPEC) -> DataFrame:
    """Fresh rollup rows for the given (sensor_id, ts) keys over all their readings.

    Only readings between the first and the last wanted bucket are scanned.
    """
    lo, hi = keys.agg(F.min("ts"), F.max("ts")).first()
    if lo is None:
        return rollup(readings.where(F.lit(False)), spec)
    rows = time_slice(readings, lo, hi + spec.width, spec.time).withColumn("_k", _bucket(spec))
    wanted = rows.join(keys.select(F.col("sensor_id").alias(spec.key), F.col("ts").alias("_k")), [spec.key, "_k"], "left_semi").drop("_k")
    return rollup(wanted, spec)


def repair_legacy_counters(readings: DataFrame, rollups: DataFrame) -> DataFrame:
    """Stored rows with true counters in place of those the old formula copied from ``FwdWh``.

    They come from a fresh rollup of the row's minute, and are null if no
    readings of it are left.  Other rows and columns stay, repeats too.
    """
    counters = ["FwdVAh", "FwdVARhC", "FwdVARhR"]
    fresh = rebuild_minutes(readings, rollups.where(has_legacy_counters()).select(*KEY).distinct())
    true = fresh.select(*KEY, *[F.col(c).alias(f"true_{c}") for c in counters])
    repaired = {c: F.when(has_legacy_counters(), F.col(f"true_{c}")).otherwise(F.col(c)) for c in counters}
    return rollups.join(true, KEY, "left").withColumns(repaired).select(*ROLLUP_COLUMNS)
