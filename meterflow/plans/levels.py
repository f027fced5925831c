"""Hour, day and month rollups kept current from stored partial rollups.

Every run reduces its new readings to one partial row per sensor and hour and
stores them under the run's name.  The levels of the months it touched are then
merged from the partial rows of all runs; no earlier reading is read again.  A
run that stopped is repeated under its name and replaces what it had stored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterflow.operators.partials import finish_partials, merge_partials, partial_rollup
from meterflow.schema import ROLLUP_COLUMNS
from meterflow.sources.files import partition_values, path_exists
from meterflow.spec import METER_SPEC, RollupSpec

HOUR, DAY = 3600, 86400


def _month_start(hour: str) -> F.Column:
    """Days from the epoch to the first day of the UTC month that an hour, counted from the epoch, is in."""
    return F.unix_date(F.trunc(F.date_from_unix_date(F.floor(F.col(hour) / 24).cast("int")), "month"))


def add_readings(spark: SparkSession, readings: DataFrame, table: str, run: str, spec: RollupSpec = METER_SPEC) -> None:
    """Add readings that no other run has added to the levels at ``table``.

    Readings without device time or sensor are ignored, repeats count.
    """
    timed = readings.where(F.col(spec.time).isNotNull() & F.col(spec.key).isNotNull())
    hours = partial_rollup(timed.withColumn("hour", F.floor(F.col(spec.time) / HOUR)), [spec.key, "hour"], spec)
    own = f"{table}/parts/run={run}"
    hours.withColumn("month", _month_start("hour")).hint("rebalance", "month").write.mode("overwrite").partitionBy("month").parquet(own)
    months = [int(m) for m in partition_values(spark, own, "month")]
    if months:
        parts = spark.read.parquet(f"{table}/parts").where(F.col("month").isin(months))
        (_levels(parts, spec).hint("rebalance", "month").write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("month").parquet(f"{table}/levels"))


def _levels(parts: DataFrame, spec: RollupSpec) -> DataFrame:
    next_month = F.unix_date(F.add_months(F.date_from_unix_date("month"), 1))
    periods = F.array(*[F.struct(F.lit(level).alias("level"), start.cast("double").alias("ts"), seconds.cast("double").alias("seconds")) for level, start, seconds in (
        ("hour", F.col("hour") * HOUR, F.lit(HOUR)),
        ("day", F.floor(F.col("hour") / 24) * DAY, F.lit(DAY)),
        ("month", F.col("month").cast("long") * DAY, (next_month - F.col("month")) * DAY))])
    each = parts.withColumn("period", F.explode(periods)).select("*", "period.*").drop("period", "hour", "run")
    merged = merge_partials(each, ["level", spec.key, "ts", "seconds", "month"], spec)
    return finish_partials(merged, F.col("seconds"), F.col("level"), F.col("ts"), F.col("month"), spec=spec)


def read_levels(spark: SparkSession, table: str) -> DataFrame:
    """One row per ``level`` (hour, day or month), sensor and period with readings; ``ts`` is where the period begins."""
    if not path_exists(spark, f"{table}/levels"):
        schema = ", ".join(f"{c} {'string' if c == 'sensor_id' else 'double'}" for c in ROLLUP_COLUMNS)
        return spark.createDataFrame([], f"level string, {schema}")
    return spark.read.parquet(f"{table}/levels").select("level", *ROLLUP_COLUMNS)
