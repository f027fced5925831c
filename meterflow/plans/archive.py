"""Moving old readings to an archive once their minutes are safely rolled up.

The live table is Parquet partitioned by ``day``, the UTC day of the device
time.  A run first stages both parts of every day it touches, those that move
and those that stay, and notes this in a log.  Then it adds the moved readings
to the archive, under its own ``run``, and only afterwards replaces the days of
the live table.  Both steps give the same result when they are repeated, so a
run that stopped part-way is finished by the next one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from meterflow.plans.backfill import RunLog
from meterflow.schema import READINGS_COLUMNS, READINGS_SCHEMA
from meterflow.sources.files import path_exists
from meterflow.spec import METER_SPEC, RollupSpec
from meterflow.workspace import discard, new_run_dir

DAY = "day"
_SCHEMA = StructType([*READINGS_SCHEMA.fields, StructField(DAY, IntegerType())])


def write_live(readings: DataFrame, path: str) -> None:
    """Add readings to a live table, creating it if need be."""
    rows = readings.select(*READINGS_COLUMNS).withColumn(DAY, F.floor(F.col("TS") / 86400.0).cast("int"))
    rows.hint("rebalance", DAY).write.mode("append").partitionBy(DAY).parquet(path)


def _read(spark: SparkSession, path: str) -> DataFrame:
    """Readings of a table with their ``day``; a missing table and one without files are empty."""
    return spark.read.schema(_SCHEMA).parquet(path) if path_exists(spark, path) else spark.createDataFrame([], _SCHEMA)


def rolled_up_minutes(readings: DataFrame, rollups: DataFrame, before: float, spec: RollupSpec = METER_SPEC) -> DataFrame:
    """Sensor minutes whose readings all arrived before a time and are all in the stored rollup.

    A stored row that covers fewer readings than the minute holds now doesn't
    count, nor do readings without a device time.
    """
    minute = (F.floor(F.col(spec.time) / spec.width) * spec.width).cast("double").alias("ts")
    full = (F.count("*") / spec.expected_rows * 100).alias("full")
    minutes = readings.where(F.col(spec.time).isNotNull()).groupBy("sensor_id", minute).agg(full, F.max("TS_RECV").alias("newest"))
    stored = rollups.groupBy("sensor_id", F.col("ts").cast("double").alias("ts")).agg(F.max("data_percent").alias("stored"))
    return (minutes.where(F.col("newest") < before).join(stored, ["sensor_id", "ts"])
            .where(F.col("stored") >= F.col("full") - 1e-6).select("sensor_id", "ts"))


def _move(spark: SparkSession, live: str, archive: str, run_id: str, staged: str, newest: float) -> None:
    """Add the staged readings that move to the archive, then replace their days in the live table."""
    moved = _read(spark, f"{staged}/moves=true")
    moved.write.mode("overwrite").partitionBy(DAY).parquet(f"{archive}/run={run_id}")
    days = [day for (day,) in moved.select(DAY).distinct().collect()]
    # Readings that arrived since the days were staged stay too.
    arrived = _read(spark, live).where(F.col(DAY).isin(days) & (F.col("TS_RECV") > newest))
    kept_dir = new_run_dir(spark, "kept-readings")
    _read(spark, f"{staged}/moves=false").unionByName(arrived).write.partitionBy(DAY).parquet(kept_dir)
    kept = _read(spark, kept_dir)
    kept.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(DAY).parquet(live)
    for day in sorted(set(days) - {day for (day,) in kept.select(DAY).distinct().collect()}):
        # No reading of the day is left, so its partition is replaced by an empty one.
        kept.where(F.lit(False)).drop(DAY).coalesce(1).write.mode("overwrite").parquet(f"{live}/{DAY}={day}")
    discard(spark, kept_dir)


def archive_readings(spark: SparkSession, live: str, archive: str, rollups: DataFrame, age_days: float = 30.0) -> DataFrame:
    """Move the readings of old, rolled-up minutes from the live table to the archive; returns those moved.

    A minute is old when its last reading arrived ``age_days`` before the
    table's newest.  Minutes move whole, repeats included, and a second run
    moves nothing.  One run at a time may work on a table; readings added to
    it meanwhile stay if they arrived after all that it held before.
    """
    log = RunLog(spark, f"{live.rstrip('/')}.moves")
    for run in log.pending():
        _move(spark, live, archive, run["run_id"], run["staged"], run["hi"])
        log.close(run["run_id"])
    readings = _read(spark, live)
    newest = readings.agg(F.max("TS_RECV")).first()[0]
    if newest is None:
        return readings.select(*READINGS_COLUMNS)
    due_dir, staged = new_run_dir(spark, "archived-minutes"), new_run_dir(spark, "archived-readings")
    rolled_up_minutes(readings, rollups, newest - age_days * 86400).write.parquet(due_dir)
    due = spark.read.parquet(due_dir)
    days = [day for (day,) in due.select(F.floor(F.col("ts") / 86400).cast("int")).distinct().collect()]
    minute = (F.floor(F.col("TS") / METER_SPEC.width) * METER_SPEC.width).cast("double")
    (readings.where(F.col(DAY).isin(days) & (F.col("TS_RECV") <= newest)).withColumn("ts_minute", minute)
     .join(due.select("sensor_id", F.col("ts").alias("ts_minute"), F.lit(True).alias("due")), ["sensor_id", "ts_minute"], "left")
     .select(*READINGS_COLUMNS, DAY, F.coalesce("due", F.lit(False)).alias("moves"))
     .hint("rebalance", "moves", DAY).write.partitionBy("moves", DAY).parquet(staged))
    run_id = log.open(None, newest, staged=staged)
    _move(spark, live, archive, run_id, staged, newest)
    log.close(run_id)
    discard(spark, due_dir)
    discard(spark, staged)
    return _read(spark, f"{archive}/run={run_id}").select(*READINGS_COLUMNS)
