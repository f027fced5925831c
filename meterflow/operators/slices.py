"""Row-level selections and derived columns over readings.

Each is a narrow transformation: filters reach the Parquet scan as pushed
predicates, and nothing here shuffles.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterflow.functions.time import bucket_start, epoch_to_timestamp


def time_slice(readings: DataFrame, lo: float, hi: float | None = None, time: str = "TS") -> DataFrame:
    """Readings with ``lo <= TS < hi`` (default one minute); null times drop out."""
    hi = lo + 60 if hi is None else hi
    return readings.where((F.col(time) >= F.lit(float(lo))) & (F.col(time) < F.lit(float(hi))))


def sensor_slice(readings: DataFrame, sensors: Iterable[str], lo: float, hi: float,
                 time: str = "TS") -> DataFrame:
    """Readings of the given sensors (exact ids) within ``[lo, hi)``."""
    ids = list(dict.fromkeys(sensors))
    return time_slice(readings, lo, hi, time).where(F.col("sensor_id").isin(ids))


def event_time(readings: DataFrame, time: str = "TS", name: str = "eventTime") -> DataFrame:
    """Every reading plus the instant its device time names, as a timestamp."""
    return readings.withColumn(name, epoch_to_timestamp(time))


def bucket_align(readings: DataFrame, width: int = 60, time: str = "TS") -> DataFrame:
    """Each reading's device time with the start of its bucket."""
    return readings.select("sensor_id", time, bucket_start(time, width).alias("bucket"))


def clock_ahead(readings: DataFrame, max_ahead: float = 600.0) -> DataFrame:
    """Readings whose device time is more than ``max_ahead`` s past arrival."""
    ahead = F.col("TS") - F.col("TS_RECV")
    return readings.where(ahead > F.lit(float(max_ahead))).withColumn("ahead_s", ahead)


def split_clock_skew(readings: DataFrame, max_ahead: float = 600.0) -> tuple[DataFrame, DataFrame]:
    """(rollup input, quarantine): readings split on a device clock too far ahead."""
    return clock_plausible(readings, max_ahead), clock_ahead(readings, max_ahead)


def clock_plausible(readings: DataFrame, max_ahead: float = 600.0) -> DataFrame:
    """The complement of :func:`clock_ahead`: rows fit for rollups and watermarks.

    Rows with a null device time are kept here; rollups ignore them anyway.
    """
    ahead = F.col("TS") - F.col("TS_RECV")
    return readings.where(F.col("TS").isNull() | (ahead <= F.lit(float(max_ahead))))
