"""Turning raw readings into the cleaned table that rollups start from.

Most readings are sound and pass straight through.  The others are repaired
where the data leaves no doubt: a mistyped sensor id that only one catalog
sensor fits, and a lost or wrong device time that the serial numbers of the
neighbouring readings give back.  What stays unclear is set aside with the
reason, so that nothing vanishes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meterflow.operators.joins import join_dimension
from meterflow.operators.quality import reading_dedup
from meterflow.schema import READINGS_COLUMNS
from meterflow.sources.readings import read_readings
from meterflow.workspace import discard, new_run_dir

CLOCK_AHEAD_LIMIT = 600.0
LONGEST_GAP = 60.0
SERIALS = 3600
"""Serial numbers per piece: a sensor's neighbours are searched piece by piece, however many readings it has."""

_PLACE = ["sensor_id", "piece"]


def _plain(sensor: str) -> Column:
    return F.lower(F.regexp_replace(sensor, r"^\s+|\s+$", ""))


def _time_is_good() -> Column:
    return F.coalesce(F.col("TS") - F.col("TS_RECV") <= F.lit(CLOCK_AHEAD_LIMIT), F.lit(False))


def repair_ids(readings: DataFrame, sensors: DataFrame) -> DataFrame:
    """Readings with the catalog's spelling of their sensor id in ``known_id``.

    An id of the catalog stays.  Another becomes the only catalog id that
    equals it but for case and outer white space, or null if there are none or
    several.
    """
    ids = sensors.select("sensor_id").distinct()
    exact = ids.select("sensor_id", F.col("sensor_id").alias("exact_id"))
    alike = ids.groupBy(_plain("sensor_id").alias("plain_id")).agg(F.min("sensor_id").alias("like_id"), F.count("*").alias("n")).where("n = 1").drop("n")
    named = join_dimension(readings, exact, "sensor_id", "left").withColumn("plain_id", _plain("sensor_id"))
    return (join_dimension(named, alike, "plain_id", "left")
            .select(*READINGS_COLUMNS, F.coalesce("exact_id", "like_id").alias("known_id")))


def _neighbours(lost: DataFrame, good: DataFrame) -> DataFrame:
    """For each sensor and serial number of ``lost``, the good readings next ``before`` and ``after`` it.

    Each is a serial number with a time.  Single readings are only compared
    within the pieces that hold a lost one; other pieces are known by their
    first and last reading.
    """
    piece = F.floor(F.col("srl") / SERIALS).alias("piece")
    wanted = lost.select("sensor_id", piece, "srl").distinct()
    good = good.where(F.col("srl").isNotNull()).select("sensor_id", piece, "srl", "TS")
    near = join_dimension(good, wanted.select(*_PLACE).distinct(), _PLACE, "left_semi")
    serials = (near.unionByName(wanted.withColumn("TS", F.lit(None).cast("double")))
               .groupBy(*_PLACE, "srl").agg(F.min("TS").alias("first"), F.max("TS").alias("last")))

    def point(time: str) -> Column:
        return F.when(F.col(time).isNotNull(), F.struct("srl", F.col(time).alias("TS")))

    def passed(value: Column | str, keys: list[str], order: Column) -> Column:
        # Both directions look back, since Spark starts anew at each row for frames that look ahead.
        return F.last(value, True).over(Window.partitionBy(*keys).orderBy(order).rowsBetween(Window.unboundedPreceding, -1))

    inside = serials.select(*_PLACE, "srl", passed(point("last"), _PLACE, F.asc("srl")).alias("before"),
                            passed(point("first"), _PLACE, F.desc("srl")).alias("after"))

    # Least serial number with its least time, greatest with its greatest.
    edges = good.groupBy(*_PLACE).agg(F.min(F.struct("srl", "TS")).alias("low"), F.max(F.struct("srl", "TS")).alias("high"))
    pieces = edges.join(wanted.select(*_PLACE).distinct(), _PLACE, "full")
    around = pieces.select(*_PLACE, passed("high", ["sensor_id"], F.asc("piece")).alias("earlier"),
                           passed("low", ["sensor_id"], F.desc("piece")).alias("later"))
    return (wanted.join(inside, [*_PLACE, "srl"]).join(around, _PLACE)
            .select("sensor_id", "srl", F.coalesce("before", "earlier").alias("before"), F.coalesce("after", "later").alias("after")))


def repair_times(lost: DataFrame, good: DataFrame) -> DataFrame:
    """Readings of ``lost`` with a device time interpolated by serial number, and a ``reason`` where that fails.

    The neighbours among the ``good`` readings of the same sensor may lie at
    most a minute apart.  A reading that can't be repaired keeps its time.
    """
    found = lost.join(_neighbours(lost.where(F.col("srl").isNotNull()), good), ["sensor_id", "srl"], "left")
    gap = F.col("after.TS") - F.col("before.TS")
    share = (F.col("srl") - F.col("before.srl")) / (F.col("after.srl") - F.col("before.srl"))
    time = F.when((gap >= 0) & (gap <= LONGEST_GAP), F.col("before.TS") + gap * share)
    reason = (F.when(F.col("srl").isNull(), "no serial number")
              .when(F.col("before").isNull() | F.col("after").isNull(), "no neighbour")
              .when(F.col("time").isNull(), "neighbours too far apart")
              .when(F.col("time") - F.col("TS_RECV") > CLOCK_AHEAD_LIMIT, "clock ahead"))
    return (found.withColumn("time", time).withColumn("reason", reason)
            .withColumn("TS", F.when(F.col("reason").isNull(), F.col("time")).otherwise(F.col("TS")))
            .select(*READINGS_COLUMNS, "reason"))


def clean_readings(spark: SparkSession, readings: DataFrame, sensors: DataFrame, out: str) -> DataFrame:
    """Write the cleaned readings to ``out``/readings and the rest, with a ``reason``, to ``out``/quarantine.

    Repeats that are equal in all columns once repaired are stored once.
    Cleaning the result again changes nothing.  Returns the cleaned readings.
    """
    # The catalog is parsed from its pages, so its ids are stored for the scans that follow.
    ids_dir = new_run_dir(spark, "sensor-ids")
    sensors.select("sensor_id").distinct().coalesce(1).write.parquet(ids_dir)
    named = repair_ids(readings, spark.read.parquet(ids_dir))
    known = named.where(F.col("known_id").isNotNull()).withColumn("sensor_id", F.col("known_id")).select(*READINGS_COLUMNS)
    good = known.where(_time_is_good())
    lost_dir, repaired_dir = new_run_dir(spark, "lost-times"), new_run_dir(spark, "repaired-readings")
    known.where(~_time_is_good()).write.parquet(lost_dir)
    repair_times(spark.read.parquet(lost_dir), good).write.parquet(repaired_dir)
    repaired = spark.read.parquet(repaired_dir)
    unknown = named.where(F.col("known_id").isNull()).select(*READINGS_COLUMNS, F.lit("unknown sensor").alias("reason"))
    unknown.unionByName(repaired.where(F.col("reason").isNotNull())).write.parquet(f"{out}/quarantine")
    reading_dedup(good.unionByName(repaired.where(F.col("reason").isNull()).drop("reason"))).write.parquet(f"{out}/readings")
    discard(spark, ids_dir)
    discard(spark, lost_dir)
    discard(spark, repaired_dir)
    return read_readings(spark, f"{out}/readings")
