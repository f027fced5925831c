"""Data-quality views of raw readings: repeats, clocks, latency, gaps and resets.

Per-sensor questions are answered with aggregates that combine on the map
side, or with windows over per-minute summaries whose size is bounded by the
time span rather than by how many rows a busy sensor sends.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meterflow.functions.time import bucket_start, utc_day
from meterflow.operators.energy import counter_minutes
from meterflow.operators.joins import join_dimension
from meterflow.schema import READINGS_COLUMNS

_ORDER = ["TS", "TS_RECV", "srl"]


def reading_dedup(readings: DataFrame) -> DataFrame:
    """One row per distinct reading; rows differing in any column are all kept."""
    return readings.select(*READINGS_COLUMNS).dropDuplicates()


def latency(readings: DataFrame) -> DataFrame:
    """Readings with a device time, plus ``latency`` = arrival minus device time."""
    return readings.where(F.col("TS").isNotNull()).withColumn("latency", F.col("TS_RECV") - F.col("TS"))


def arrival_latency_stats(readings: DataFrame, late_after: float = 60.0) -> DataFrame:
    """Per sensor: readings, late readings, mean and largest arrival delay."""
    lat = latency(readings)
    return lat.groupBy("sensor_id").agg(
        F.count(F.lit(1)).alias("readings"),
        F.count(F.when(F.col("latency") > F.lit(late_after), True)).alias("late"),
        F.avg("latency").alias("mean_latency"),
        F.max("latency").alias("max_latency"),
    )


def approx_latency_quantiles(readings: DataFrame, accuracy: int = 1_000) -> DataFrame:
    """Per sensor, approximate 50th, 95th and 99th percentile of arrival delay.

    Each sensor's quantile sketch is built on the map side and merged, so a
    busy sensor costs no more shuffle than a quiet one.  A reported value's
    rank is within n / ``accuracy`` of the exact one; the default keeps that
    at a tenth of a percent while each sketch stays a few thousand entries,
    which matters when there are millions of sensors.
    """
    q = F.percentile_approx("latency", [0.5, 0.95, 0.99], accuracy).alias("q")
    return latency(readings).groupBy("sensor_id").agg(q).select(
        "sensor_id", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p95"), F.col("q")[2].alias("p99")
    )


def approx_daily_sensors(readings: DataFrame, rsd: float = 0.02) -> DataFrame:
    """Approximate count of distinct sensors reporting on each UTC day."""
    rows = readings.where(F.col("TS").isNotNull())
    return rows.groupBy(utc_day("TS").alias("day")).agg(
        F.approx_count_distinct("sensor_id", rsd).alias("sensors")
    )


def meter_resets(readings: DataFrame, counter: str = "FwdWh") -> DataFrame:
    """Every point where a sensor's counter falls between neighbouring readings.

    Falls inside a minute come with the minute's summary; falls across minutes
    compare a minute's first reading with the last one before it, in a window
    over per-minute rows.  The readings are scanned once.
    """
    known = readings.where(F.col(counter).isNotNull())
    before = F.lag("last").over(Window.partitionBy("sensor_id").orderBy("minute"))
    across = F.when(F.col("before.v") > F.col("first.v"), F.array(F.struct(F.col("before").alias("a"), F.col("first").alias("b"))))
    falls = F.concat("falls", F.coalesce(across, F.slice("falls", 1, 0)))
    return (counter_minutes(known, counter).withColumn("before", before).select("sensor_id", F.explode(falls).alias("p"))
            .select("sensor_id", F.col("p.b.TS").alias("TS"), F.col("p.b.srl").alias("srl"),
                    F.col("p.a.v").alias("before_FwdWh"), F.col("p.b.v").alias("after_FwdWh")))


def gap_report(readings: DataFrame, width: int = 60) -> DataFrame:
    """Each sensor's runs of empty buckets between two non-empty ones."""
    buckets = (readings.where(F.col("TS").isNotNull())
               .select("sensor_id", bucket_start("TS", width).alias("b")).distinct())
    w = Window.partitionBy("sensor_id").orderBy("b")
    nxt = buckets.withColumn("next_b", F.lead("b").over(w))
    gaps = nxt.where(F.col("next_b") - F.col("b") > F.lit(float(width)))
    return gaps.select(
        "sensor_id",
        (F.col("b") + F.lit(float(width))).alias("gap_start"),
        F.col("next_b").alias("gap_end"),
        ((F.col("next_b") - F.col("b")) / F.lit(float(width)) - 1).cast("bigint").alias("missing_minutes"),
    )


def daily_completeness(readings: DataFrame, rows_per_second: float = 1.0) -> DataFrame:
    """Per sensor and UTC day: readings, non-empty minutes and percent of expected."""
    per_minute = (readings.where(F.col("TS").isNotNull())
                  .groupBy("sensor_id", F.floor(F.col("TS") / 60.0).alias("m"))
                  .agg(F.count(F.lit(1)).alias("n")))
    per_day = per_minute.groupBy(
        "sensor_id", F.date_from_unix_date(F.floor(F.col("m") / 1440).cast("int")).alias("day")
    ).agg(F.sum("n").alias("readings"), F.count(F.lit(1)).alias("minutes"))
    return per_day.withColumn(
        "data_percent", F.col("readings") / F.lit(86400.0 * rows_per_second) * F.lit(100.0)
    )


def daily_energy(readings: DataFrame, counter: str = "FwdWh") -> DataFrame:
    """Per sensor and UTC day: the counter's first and last values and their difference."""
    order = F.struct(*_ORDER)
    rows = readings.where(F.col("TS").isNotNull() & F.col(counter).isNotNull())
    agg = rows.groupBy("sensor_id", utc_day("TS").alias("day")).agg(
        F.min_by(counter, order).alias("first_FwdWh"),
        F.max_by(counter, order).alias("last_FwdWh"),
        F.count(F.lit(1)).alias("readings"),
    )
    return agg.select("sensor_id", "day", "first_FwdWh", "last_FwdWh",
                      (F.col("last_FwdWh") - F.col("first_FwdWh")).alias("energy_wh"), "readings")


def sensor_activity(readings: DataFrame) -> DataFrame:
    """Per sensor: rows, device and arrival time ranges, and minutes covered.

    Minutes are counted exactly by summarising each sensor minute first, so
    the distinct count never holds a sensor's raw rows in one place.
    """
    per_minute = readings.groupBy("sensor_id", F.floor(F.col("TS") / 60.0).alias("m")).agg(
        F.count(F.lit(1)).alias("n"),
        F.min("TS").alias("lo"), F.max("TS").alias("hi"),
        F.min("TS_RECV").alias("a_lo"), F.max("TS_RECV").alias("a_hi"),
    )
    return per_minute.groupBy("sensor_id").agg(
        F.sum("n").alias("rows"),
        F.min("lo").alias("first_ts"), F.max("hi").alias("last_ts"),
        F.min("a_lo").alias("first_arrival"), F.max("a_hi").alias("last_arrival"),
        F.count("m").alias("minutes"),
    )


def unknown_sensor_readings(readings: DataFrame, catalog: DataFrame) -> DataFrame:
    """Readings from ids the catalog lacks, with the catalog id they likely mean.

    ``near`` is a catalog id equal to the unknown one after trimming white
    space and ignoring case.
    """
    per_id = readings.groupBy("sensor_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.min("TS_RECV").alias("first_arrival"),
        F.max("TS_RECV").alias("last_arrival"),
    )
    known = catalog.select("sensor_id")
    unknown = join_dimension(per_id, known, "sensor_id", "left_anti")

    def norm(c):
        return F.lower(F.regexp_replace(c, r"^\s+|\s+\z", ""))

    candidates = known.select(norm(F.col("sensor_id")).alias("_norm"), F.col("sensor_id").alias("_near"))
    matched = join_dimension(unknown.withColumn("_norm", norm(F.col("sensor_id"))), candidates, "_norm", "left")
    return matched.groupBy("sensor_id", "rows", "first_arrival", "last_arrival").agg(
        F.min("_near").alias("near")
    )


def stale_sensors(readings: DataFrame, catalog: DataFrame, as_of: float, horizon: float = 3600.0) -> DataFrame:
    """Catalog sensors with no arrival in ``[as_of - horizon, as_of]``.

    ``last_arrival`` is the latest arrival not after ``as_of`` (epoch seconds).
    """
    t = F.lit(float(as_of))
    upto = readings.where(F.col("TS_RECV") <= t).groupBy("sensor_id").agg(
        F.max("TS_RECV").alias("last_arrival")
    )
    sensors = catalog.select("sensor_id", "location")
    joined = sensors.join(upto, "sensor_id", "left")
    stale = F.col("last_arrival").isNull() | (F.col("last_arrival") < t - F.lit(float(horizon)))
    return joined.where(stale).select("sensor_id", "location", "last_arrival")
