"""Resume points of a backfill: the first bucket not yet rolled up.

The rule: if the target's newest bucket is at or after the base time, resume
one bucket after it; otherwise start at the later of the source's earliest
device time and the base, rounded down to a bucket start.  A missing value
(empty table, all nulls) reads as 0.  Both sides are single aggregates, so
this is two small jobs whatever the table sizes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterflow.functions.time import bucket_start
from meterflow.operators.joins import join_dimension

# 2016-10-01 00:00 in Asia/Kolkata (UTC+05:30): the earliest bucket any
# backfill goes back to.
DEFAULT_BASE = 1475260200.0


def _start(target_max: Column, source_min: Column, base: float, width: int) -> Column:
    tmax = F.coalesce(target_max, F.lit(0.0))
    smin = F.coalesce(source_min, F.lit(0.0))
    resumed = tmax + F.lit(float(width))
    fresh = bucket_start(F.greatest(smin, F.lit(float(base))), width)
    return F.when(tmax >= F.lit(float(base)), resumed).otherwise(fresh).cast("double")


def resume_point(source: DataFrame, target: DataFrame, base: float = DEFAULT_BASE,
                 width: int = 60) -> DataFrame:
    """One row, ``start_ts``: where a whole-table backfill resumes.

    Both extremes come from one aggregate over the two tables' single
    relevant columns, side by side.
    """
    none = F.lit(None).cast("double")
    stored = target.select(F.col("ts").cast("double").alias("t"), none.alias("s"))
    read = source.select(none.alias("t"), F.col("TS").cast("double").alias("s"))
    ends = stored.unionByName(read).agg(F.max("t").alias("tmax"), F.min("s").alias("smin"))
    return ends.select(_start(F.col("tmax"), F.col("smin"), base, width).alias("start_ts"))


def _sensor_points(source: DataFrame, target: DataFrame, base: float, width: int) -> DataFrame:
    seen = source.groupBy("sensor_id").agg(F.min("TS").alias("smin"), F.max("TS").alias("newest"))
    tmax = target.groupBy("sensor_id").agg(F.max(F.col("ts").cast("double")).alias("tmax"))
    both = seen.join(tmax, "sensor_id", "left")
    return both.select("sensor_id", _start(F.col("tmax"), F.col("smin"), base, width).alias("start_ts"), "newest")


def sensor_resume_points(source: DataFrame, target: DataFrame, base: float = DEFAULT_BASE,
                         width: int = 60) -> DataFrame:
    """Per source sensor, ``start_ts``: where its own backfill resumes.

    Target sensors absent from the source give no row.
    """
    return _sensor_points(source, target, base, width).drop("newest")


def open_resume_points(source: DataFrame, target: DataFrame, base: float = DEFAULT_BASE,
                       width: int = 60) -> DataFrame:
    """The resume points of the sensors that have readings from there on."""
    return _sensor_points(source, target, base, width).where("newest >= start_ts").drop("newest")


def from_resume_points(readings: DataFrame, points: DataFrame, end_exclusive: float) -> DataFrame:
    """Readings of each sensor from its resume point up to ``end_exclusive``.

    The earliest resume point bounds the scan.
    """
    earliest = points.agg(F.min("start_ts")).first()[0]
    if earliest is None:
        return readings.where(F.lit(False))
    due = readings.where((F.col("TS") >= F.lit(earliest)) & (F.col("TS") < F.lit(float(end_exclusive))))
    return join_dimension(due, points, "sensor_id", "inner").where("TS >= start_ts").drop("start_ts")
