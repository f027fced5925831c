"""Monitors of live streams: what became of each reading, and micro-batch summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterflow.operators.decode import decode_payloads
from meterflow.functions.time import bucket_start
from meterflow.sources.files import path_exists
from meterflow.spec import METER_SPEC, RollupSpec
from meterflow.streaming import sinks
from meterflow.streaming.live import MAX_CLOCK_AHEAD


def reading_account(received: DataFrame, rolled: DataFrame, delay: float = 600.0, max_ahead: float = MAX_CLOCK_AHEAD,
                    spec: RollupSpec = METER_SPEC) -> DataFrame:
    """Per sensor, what a watermarked rollup did with the readings it received.

    ``rolled`` holds the windows it emitted.  Readings without device time
    (``no_time``) and with clocks far ahead (``ahead``) are never rolled up, and
    those of windows that the last watermark left ``open`` not yet.  Of the
    rest, the emitted windows count what was ``rolled_up``; what they lack came
    ``late``.
    """
    time, width = F.col(spec.time), float(spec.width)
    ahead = F.coalesce(time - F.col("TS_RECV") > max_ahead, F.lit(False))
    newest = received.where(~ahead).agg(F.max(time)).first()[0] or 0.0
    fate = (F.when(time.isNull(), "no_time").when(ahead, "ahead")
            .when(bucket_start(time, spec.width) + width > newest - delay, "open").otherwise("closed"))
    counts = received.groupBy(F.col(spec.key).alias("sensor_id")).agg(
        F.count("*").alias("received"), *[F.count_if(fate == f).alias(f) for f in ("no_time", "ahead", "open", "closed")])
    rows = F.round(F.col("data_percent") / 100 * (width * spec.rows_per_second)).cast("long")
    emitted = rolled.groupBy("sensor_id").agg(F.sum(rows).alias("rolled_up"))
    done = F.coalesce("rolled_up", F.lit(0).cast("long"))
    return counts.join(emitted, "sensor_id", "left").select(
        "sensor_id", "received", "no_time", "ahead", "open", (F.col("closed") - done).alias("late"), done.alias("rolled_up"))


def microbatch_summaries(spark: SparkSession, feed: DataFrame, run_dir: str,
                         trigger: dict | None = None) -> DataFrame:
    """Per trigger: payloads decoded, the first one's device time and mean ``W``.

    "First" is the earliest message by partition and offset.  In production
    run it with ``trigger={"processingTime": "3 seconds"}``.
    """
    payloads = decode_payloads(feed, keep=("partition", "offset"))
    out = f"{run_dir}/summary"

    def summarise(batch: DataFrame, batch_id: int) -> None:
        first = F.min_by("timestamp", F.struct("partition", "offset"))
        (batch.agg(F.count(F.lit(1)).alias("payloads"), first.alias("first_timestamp"), F.avg("W").alias("W"))
         .withColumn("batch_id", F.lit(batch_id).cast("bigint"))
         .write.mode("overwrite").parquet(f"{out}/batch_id={batch_id}"))

    sinks.run(sinks.foreach_trigger(payloads, summarise, f"{run_dir}/checkpoint", "append", trigger))
    if not path_exists(spark, out):
        return spark.createDataFrame([], "payloads bigint, first_timestamp double, W double, batch_id bigint")
    return spark.read.parquet(out)
