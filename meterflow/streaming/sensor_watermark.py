"""A live minute rollup in which every sensor has a watermark of its own.

A stream's common watermark follows its most advanced sensor, so one that lags
behind the others, after an outage say, loses its readings.  Here a reading is
late only against earlier arrivals of the same sensor.

Between triggers, two small tables are kept: the open windows, as partial
rollups, and how far each sensor's clock has come.  Each trigger writes them
anew beside those of the trigger before, so a trigger that is repeated after a
failure begins from the same state and writes the same rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meterflow.functions.time import epoch_to_timestamp
from meterflow.operators.partials import finish_partials, merge_partials, partial_rollup
from meterflow.sources.files import partition_values
from meterflow.spec import METER_SPEC, RollupSpec
from meterflow.streaming.live import MAX_CLOCK_AHEAD
from meterflow.streaming.sinks import foreach_trigger, read_batches, run

_LONG_AGO = -1e18


def _marks(clocks: DataFrame) -> DataFrame:
    """What :func:`_clocks` has to know of earlier triggers: the newest arrival, and the greatest device time before it."""
    marks = F.array(F.struct(F.lit(_LONG_AGO).alias("TS_RECV"), F.col("before").alias("TS")), F.struct(F.col("at").alias("TS_RECV"), F.col("top").alias("TS")))
    return clocks.select("sensor_id", F.explode(marks).alias("m")).select("sensor_id", "m.*")


def _clocks(batch: DataFrame, marks: DataFrame | None) -> DataFrame:
    """For each sensor and arrival time the greatest device time by then, ``top``, and ``before`` then."""
    rows = batch.select("sensor_id", "TS_RECV", "TS")
    tops = (rows if marks is None else rows.unionByName(marks)).groupBy("sensor_id", "TS_RECV").agg(F.max("TS").alias("top"))
    earlier = Window.partitionBy("sensor_id").orderBy("TS_RECV").rowsBetween(Window.unboundedPreceding, -1)
    return tops.withColumn("before", F.max("top").over(earlier))


def _windows(parts: DataFrame, spec: RollupSpec) -> DataFrame:
    window = F.struct(epoch_to_timestamp("ts").alias("start"), epoch_to_timestamp(F.col("ts") + spec.width).alias("end"))
    return finish_partials(parts, F.lit(float(spec.width)), window.alias("window"), spec=spec)


def rollup_by_sensor_clock(spark: SparkSession, readings: DataFrame, out: str, delay: float = 600.0,
                           max_ahead: float = MAX_CLOCK_AHEAD, spec: RollupSpec = METER_SPEC, trigger: dict | None = None) -> None:
    """Roll streamed readings up under ``out``, appending each window once.

    The stream brings readings in the order of arrival.  A window is finished
    ``delay`` seconds after its end by its sensor's own clock, and later
    readings of it are dropped.  Readings without device time, and those more
    than ``max_ahead`` seconds ahead of their arrival, are left out.
    """
    def stored(name: str, batch_id: int) -> str:
        return f"{out}/{name}/turn={batch_id % 2}"

    def close_windows(batch: DataFrame, batch_id: int) -> None:
        sane = batch.where(F.col("sensor_id").isNotNull() & (F.col("TS") - F.col("TS_RECV") <= max_ahead))
        clocks = _clocks(sane, _marks(spark.read.parquet(stored("clocks", batch_id - 1))) if batch_id else None).persist()
        try:
            newest = [F.max_by(c, "TS_RECV").alias(c) for c in ("top", "before")]
            clocks.groupBy("sensor_id").agg(F.max("TS_RECV").alias("at"), *newest).write.mode("overwrite").parquet(stored("clocks", batch_id))
            start = F.floor(F.col("TS") / spec.width) * spec.width
            timely = sane.join(clocks, ["sensor_id", "TS_RECV"]).where(F.col("before").isNull() | (start + spec.width > F.col("before") - delay))
            # The start is named "ts" only once the device time "TS" is gone: names match in any case.
            parts = partial_rollup(timely.withColumn("start", start.cast("double")), ["sensor_id", "start"], spec).withColumnRenamed("start", "ts")
            if batch_id:
                open_before = spark.read.parquet(stored("windows-held", batch_id - 1)).where("not closed")
                parts = merge_partials(parts.unionByName(open_before.select(*parts.columns)), ["sensor_id", "ts"], spec)
            # A reading that arrives together with the newest one may still belong to a window which that one would close.
            closed = F.coalesce(F.col("ts") + spec.width <= F.col("before") - delay, F.lit(False))
            reached = spark.read.parquet(stored("clocks", batch_id)).select("sensor_id", "top", "before")
            parts.join(reached, "sensor_id").withColumn("closed", closed).write.mode("overwrite").parquet(stored("windows-held", batch_id))
        finally:
            clocks.unpersist()
        finished = spark.read.parquet(stored("windows-held", batch_id)).where("closed")
        _windows(finished, spec).write.mode("overwrite").parquet(f"{out}/windows/batch_id={batch_id}")

    run(foreach_trigger(readings, close_windows, f"{out}/checkpoint", trigger=trigger))


def finished_windows(spark: SparkSession, out: str, delay: float = 600.0, spec: RollupSpec = METER_SPEC) -> DataFrame:
    """All windows finished by now, including those that only the newest arrivals finished."""
    last = max(int(n) for n in partition_values(spark, f"{out}/windows", "batch_id"))
    held = spark.read.parquet(f"{out}/windows-held/turn={last % 2}").where("not closed")
    pending = held.where(F.col("ts") + spec.width <= F.col("top") - delay)
    return read_batches(spark, f"{out}/windows").unionByName(_windows(pending, spec))
