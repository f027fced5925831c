"""Ready-to-run streaming jobs over a folder of tables.

Each job reads ``readings`` or ``feed_messages`` from the folder as a file
stream, runs until everything available is processed (an ``availableNow``
trigger), and returns what its sink holds.  Checkpoints and sinks live in a
fresh folder under the session's shared checkpoint folder.  In production the
same functions run with a processing-time trigger over a landing folder or a
Kafka subscription.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterflow.jobs import INCOMER, _catalog, arrival_pieces
from meterflow.plans import landing, target
from meterflow.sources.feed import stream_feed
from meterflow.sources.files import path_exists
from meterflow.sources.readings import read_readings, stream_readings
from meterflow.streaming import monitor, sinks
from meterflow.streaming.live import (
    fast_clock_readings,
    feed_readings,
    keep_current,
    live_power as live_power_view,
    name_sensors,
    readings_by_topic,
    site_totals,
    topic_readings,
    topic_windows,
    windowed_rollup,
)
from meterflow.streaming.lost_inserts import lost_inserts
from meterflow.streaming.sensor_watermark import finished_windows, rollup_by_sensor_clock
from meterflow.workspace import new_run_dir

WATERMARK = "10 minutes"


def _readings_stream(spark: SparkSession, folder: str) -> DataFrame:
    return stream_readings(spark, f"{folder}/readings.parquet")


def _feed_stream(spark: SparkSession, folder: str, **options) -> DataFrame:
    return stream_feed(spark, f"{folder}/feed_messages.parquet", **options)


def _complete(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    run = new_run_dir(spark, name)
    sinks.run(sinks.complete_to_table(df, f"{run}/sink", f"{run}/checkpoint"))
    return spark.read.parquet(f"{run}/sink")


def _append(spark: SparkSession, df: DataFrame, name: str, **options) -> DataFrame:
    run = new_run_dir(spark, name)
    sinks.run(sinks.append_to_table(df, f"{run}/sink", f"{run}/checkpoint", **options))
    if not path_exists(spark, f"{run}/sink"):
        return spark.createDataFrame([], df.schema)
    return sinks.read_batches(spark, f"{run}/sink")


def stream_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Every rollup formula over one-minute windows of streaming readings."""
    return _complete(spark, windowed_rollup(_readings_stream(spark, folder)), "stream-rollup")


def live_power(spark: SparkSession, folder: str) -> DataFrame:
    """Per sensor and one-minute window of streamed readings, the mean real power."""
    return _complete(spark, live_power_view(_readings_stream(spark, folder)), "live-power")


def run_topic_rollup(spark: SparkSession, feed: DataFrame, catalog: Callable[[], DataFrame], run: str) -> DataFrame:
    """Roll the feed up by topic and name the sensors on each trigger, from the catalog as it is then."""
    sinks.run(sinks.complete_to_table(topic_windows(feed), f"{run}/sink", f"{run}/checkpoint",
                                      finish=lambda windows: name_sensors(windows, catalog())))
    return spark.read.parquet(f"{run}/sink")


def live_topic_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """The live job for all sensors: decode, resolve, and keep windows current."""
    run = new_run_dir(spark, "live-topic-rollup")
    return run_topic_rollup(spark, _feed_stream(spark, folder), lambda: _catalog(spark, folder), run)


def sensor_live_rollup(spark: SparkSession, folder: str, sensor_id: str = INCOMER) -> DataFrame:
    """One sensor's topic as a stream, rolled up by minute; fails if it has no topic."""
    row = _catalog(spark, folder).where(F.col("sensor_id") == sensor_id).select("topic").first()
    if row is None:
        raise LookupError(f"sensor {sensor_id!r} has no topic in the catalog")
    readings = topic_readings(_feed_stream(spark, folder), row[0], sensor_id)
    return _complete(spark, windowed_rollup(readings), "sensor-live-rollup")


def kafka_envelope_view(feed: DataFrame, topic: str = "data") -> DataFrame:
    """The messages of one broker topic, key and value still binary."""
    return feed.where(F.col("topic") == topic).select("key", "value", "partition", "offset", "timestamp")


def kafka_envelope(spark: SparkSession, folder: str) -> DataFrame:
    """The messages of the broker topic that carries every sensor, as they stream in."""
    return _append(spark, kafka_envelope_view(_feed_stream(spark, folder)), "kafka-envelope")


def _quarantine(spark: SparkSession, readings: DataFrame, name: str) -> None:
    """Keep the readings that a watermarked rollup leaves out in a table of their own."""
    run = new_run_dir(spark, name)
    sinks.run(sinks.append_to_table(fast_clock_readings(readings), f"{run}/sink", f"{run}/checkpoint"))


def kafka_live_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Finished one-minute windows (ten-minute watermark) appended to a table.

    A window gets its sensor from the catalog as it is when the window closes.
    """
    feed = _feed_stream(spark, folder).where(F.col("topic") == "data")
    _quarantine(spark, readings_by_topic(feed), "kafka-live-quarantine")
    return _append(spark, topic_windows(feed, watermark=WATERMARK), "kafka-live-rollup",
                   finish=lambda windows: name_sensors(windows, _catalog(spark, folder)))


def topic_stream_view(feed: DataFrame, topic: str | None = None) -> DataFrame:
    """Messages as (topic, payload text, arrival time), optionally one topic's."""
    out = feed.select(F.col("key").cast("string").alias("topic"),
                      F.col("value").cast("string").alias("value"), "timestamp")
    return out if topic is None else out.where(F.col("topic") == topic)


def topic_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Every streamed message as topic text, payload text and arrival time."""
    return _append(spark, topic_stream_view(_feed_stream(spark, folder)), "topic-stream")


def stream_message_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """One copy of every message, deduplicated exactly as the feed streams in.

    Each trigger keeps the messages no earlier trigger delivered, checked
    against a ledger of message ids partitioned by offset range.
    """
    run = new_run_dir(spark, "message-dedup")
    ledger, sink = f"{run}/ledger", f"{run}/sink"

    def keep_new(batch: DataFrame, batch_id: int) -> None:
        fresh = landing.new_messages(spark, batch, batch_id, ledger).drop("timestampType").persist()
        fresh.write.mode("overwrite").parquet(f"{sink}/batch_id={batch_id}")
        landing.remember(fresh, batch_id, ledger)
        fresh.unpersist()

    sinks.run(sinks.foreach_trigger(_feed_stream(spark, folder, max_files_per_trigger=landing.FILES_PER_TRIGGER), keep_new, f"{run}/checkpoint"))
    if not path_exists(spark, sink):
        return spark.createDataFrame([], "key binary, value binary, topic string, partition int, "
                                         "offset bigint, timestamp timestamp")
    return sinks.read_batches(spark, sink)


def ledger_compaction(spark: SparkSession, folder: str) -> DataFrame:
    """Land the feed in three runs, compact the record of its messages, and return those that landed."""
    run = new_run_dir(spark, "ledger-compaction")
    feed = spark.read.parquet(f"{folder}/feed_messages.parquet")
    for piece in arrival_pieces(feed, F.col("timestamp").cast("double"), 3):
        piece.write.mode("append").parquet(f"{run}/landing")
        landing.land_feed(spark, f"{run}/landing", lambda: _catalog(spark, folder), f"{run}/out")
    landing.compact_ledger(spark, f"{run}/out")
    return landing.landed_messages(spark, f"{run}/out")


def stream_watermark(spark: SparkSession, folder: str) -> DataFrame:
    """Windows emitted once when the ten-minute watermark closes them."""
    readings = _readings_stream(spark, folder)
    _quarantine(spark, readings, "watermark-quarantine")
    rolled = windowed_rollup(readings, watermark=WATERMARK)
    return _append(spark, rolled, "stream-watermark")


def live_site_load(spark: SparkSession, folder: str) -> DataFrame:
    """Live total real power per catalog location and minute."""
    run = new_run_dir(spark, "live-site-load")

    def totals(batch: DataFrame, batch_id: int) -> None:
        site_totals(batch, _catalog(spark, folder)).write.mode("overwrite").parquet(f"{run}/sink")

    per_sensor = live_power_view(_readings_stream(spark, folder))
    sinks.run(sinks.foreach_trigger(per_sensor, totals, f"{run}/checkpoint", "complete"))
    return spark.read.parquet(f"{run}/sink")


def stream_rollup_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Keep a rollup table current by upserting every revised minute per trigger."""
    run = new_run_dir(spark, "stream-upsert")
    keep_current(spark, _readings_stream(spark, folder), f"{run}/table", f"{run}/checkpoint")
    return target.read_table(spark, f"{run}/table")


def live_reading_account(spark: SparkSession, folder: str) -> DataFrame:
    """Per sensor, what became of every reading that a watermarked live rollup received.

    The readings arrive in four pieces, each read by a restart of the stream.
    """
    run = new_run_dir(spark, "reading-account")
    readings = read_readings(spark, f"{folder}/readings.parquet")
    for piece in arrival_pieces(readings, F.col("TS_RECV"), 4):
        piece.write.mode("append").parquet(f"{run}/landing")
        arriving = stream_readings(spark, f"{run}/landing")
        sinks.run(sinks.append_to_table(windowed_rollup(arriving, watermark=WATERMARK), f"{run}/rollups", f"{run}/rollups-checkpoint"))
        sinks.run(sinks.append_to_table(fast_clock_readings(arriving), f"{run}/quarantine", f"{run}/quarantine-checkpoint"))
    return monitor.reading_account(read_readings(spark, f"{run}/landing"), sinks.read_batches(spark, f"{run}/rollups"))


def sensor_watermark_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Finished one-minute windows of streamed readings, each sensor by its own ten-minute watermark.

    The readings arrive in four pieces, each read by a restart of the stream.
    """
    run = new_run_dir(spark, "sensor-watermark")
    for piece in arrival_pieces(read_readings(spark, f"{folder}/readings.parquet"), F.col("TS_RECV"), 4):
        piece.write.mode("append").parquet(f"{run}/landing")
        rollup_by_sensor_clock(spark, stream_readings(spark, f"{run}/landing"), f"{run}/out")
    return finished_windows(spark, f"{run}/out")


def lost_insert_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Feed messages whose reading was not inserted within ten minutes, from feed and readings as two streams.

    Both arrive in three pieces cut at the same times, each read by a restart.
    """
    run = new_run_dir(spark, "lost-inserts")
    feed = spark.read.parquet(f"{folder}/feed_messages.parquet")
    readings, sent = read_readings(spark, f"{folder}/readings.parquet"), F.col("timestamp").cast("double")
    first, last = feed.agg(F.min(sent), F.max(sent)).first()
    third = ((last or 0.0) - (first or 0.0)) / 3
    cuts = [float("-inf"), (first or 0.0) + third, (first or 0.0) + 2 * third, float("inf")]
    for lo, hi in zip(cuts, cuts[1:]):
        feed.where((sent >= lo) & (sent < hi)).write.mode("append").parquet(f"{run}/feed")
        readings.where((F.col("TS_RECV") >= lo) & (F.col("TS_RECV") < hi)).write.mode("append").parquet(f"{run}/readings")
        lost = lost_inserts(stream_feed(spark, f"{run}/feed"), stream_readings(spark, f"{run}/readings"), _catalog(spark, folder))
        sinks.run(sinks.append_to_table(lost, f"{run}/sink", f"{run}/checkpoint"))
    return sinks.read_batches(spark, f"{run}/sink")


def stream_late_drops(spark: SparkSession, folder: str) -> DataFrame:
    """Per sensor, readings a ten-minute watermark discards as late."""
    return live_reading_account(spark, folder).where("late > 0").select("sensor_id", F.col("late").alias("dropped"))


def microbatch_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per trigger: payloads received, the first one's device time, mean real power."""
    run = new_run_dir(spark, "microbatch-summary")
    return monitor.microbatch_summaries(spark, _feed_stream(spark, folder), run)


def console_sink(spark: SparkSession, folder: str) -> DataFrame:
    """Print the live rollup of every trigger, untruncated; returns per-trigger progress."""
    readings = feed_readings(_feed_stream(spark, folder), _catalog(spark, folder))
    run = new_run_dir(spark, "console")
    query = sinks.run(sinks.to_console(windowed_rollup(readings), f"{run}/checkpoint"))
    rows = [(p["batchId"], p["numInputRows"]) for p in query.recentProgress]
    return spark.createDataFrame(rows, "batch_id bigint, input_rows bigint")


def stream_restart(spark: SparkSession, folder: str) -> DataFrame:
    """Run the live rollup over part of the feed, stop, and restart from the checkpoint.

    The feed is landed in two parts split at the middle of its broker time
    range; the second part lands only after the first run has stopped.
    """
    run = new_run_dir(spark, "restart")
    feed = spark.read.parquet(f"{folder}/feed_messages.parquet")
    for piece in arrival_pieces(feed, F.col("timestamp").cast("double"), 2):
        piece.write.mode("append").parquet(f"{run}/landing")
        rolled = run_topic_rollup(spark, stream_feed(spark, f"{run}/landing"), lambda: _catalog(spark, folder), run)
    return rolled
