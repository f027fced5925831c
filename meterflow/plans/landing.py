"""Landing the broker feed as a readings table, exactly once.

The feed is read as a stream so a restart continues from its checkpoint.
Redelivered copies (same topic, partition and offset) are dropped without
any streaming state: each trigger drops the copies inside itself, then
anti-joins its messages against a ledger of the message ids landed by
earlier triggers.  The ledger is partitioned by offset range, so a trigger
reads only the ranges its own offsets fall in, however long the feed grows.
Ledger rows of the same trigger id are ignored, so a trigger replayed after a
failure lands the same messages again and overwrites its own output folders.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterflow.functions.payload import payload_reason
from meterflow.operators.catalog import accepted_records
from meterflow.operators.decode import MESSAGE_ID, decode_readings
from meterflow.operators.joins import join_dimension
from meterflow.plans.compaction import compact, finish_compaction
from meterflow.schema import READINGS_SCHEMA
from meterflow.sources.feed import stream_feed
from meterflow.sources.files import path_exists
from meterflow.sources.readings import conform_readings, read_readings
from meterflow.streaming.sinks import foreach_trigger, run
from meterflow.workspace import new_run_dir

# Offsets per ledger folder: a trigger's offsets of one partition usually fall
# in one or two folders.
OFFSET_RANGE = 1 << 20

# A trigger without messages leaves a ledger without files, so its columns are fixed here.
LEDGER_SCHEMA = "topic string, partition int, offset bigint, batch_id bigint, orange bigint"

# Landed files that one trigger takes, so that a long backlog lands in steps.
FILES_PER_TRIGGER = 1000

__all__ = ["FILES_PER_TRIGGER", "OFFSET_RANGE", "BadPayload", "compact_ledger", "fill_gaps", "land_feed", "landed_messages",
           "new_messages", "quarantine", "quarantined_messages", "remember", "replay_quarantine"]


def _ranged(df: DataFrame) -> DataFrame:
    return df.withColumn("orange", F.floor(F.col("offset") / F.lit(OFFSET_RANGE)).cast("bigint"))


def new_messages(spark: SparkSession, batch: DataFrame, batch_id: int, ledger: str) -> DataFrame:
    """The messages of a trigger that no earlier trigger has landed, one copy each."""
    finish_compaction(spark, ledger, LEDGER_SCHEMA, "orange")
    unique = batch.dropDuplicates(MESSAGE_ID)
    if not path_exists(spark, ledger):
        return unique
    ranges = [r[0] for r in _ranged(unique).select("orange").distinct().collect()]
    seen = (spark.read.schema(LEDGER_SCHEMA).parquet(ledger)
            .where(F.col("orange").isin(ranges) & (F.col("batch_id") < F.lit(batch_id)))
            .select(*MESSAGE_ID))
    return unique.join(seen, MESSAGE_ID, "left_anti")


def remember(messages: DataFrame, batch_id: int, ledger: str) -> None:
    """Record a trigger's landed message ids (repeating a record is harmless)."""
    ids = _ranged(messages.select(*MESSAGE_ID)).withColumn("batch_id", F.lit(batch_id).cast("bigint"))
    ids.write.mode("append").partitionBy("orange").parquet(ledger)


def quarantine(batch: DataFrame, catalog: DataFrame) -> DataFrame:
    """Messages that do not land, with the reason: undecodable payloads and unresolved topics."""
    text = F.col("value").cast("string")
    messages = batch.select(*MESSAGE_ID, "timestamp", F.col("key").cast("string").alias("key"), text.alias("value"), payload_reason(text).alias("reason"))
    valid = messages.where("reason is null").drop("reason")
    unknown = join_dimension(valid, catalog.select(F.col("topic").alias("key")), "key", "left_anti")
    return messages.where("reason is not null").unionByName(unknown.withColumn("reason", F.lit("unresolved_topic")))


def landed_messages(spark: SparkSession, out: str) -> DataFrame:
    """The ids of all messages that landed under ``out`` for at least one sensor."""
    seen = spark.read.schema(LEDGER_SCHEMA).parquet(f"{out}/_ledger").select(*MESSAGE_ID).distinct()
    return seen.join(quarantined_messages(spark, out).select(*MESSAGE_ID), MESSAGE_ID, "left_anti")


def quarantined_messages(spark: SparkSession, out: str) -> DataFrame:
    """The messages in quarantine under ``out``, without those replayed since."""
    held = spark.read.parquet(f"{out}/quarantine").drop("batch_id")
    if not path_exists(spark, f"{out}/_replayed"):
        return held
    return held.join(spark.read.parquet(f"{out}/_replayed").select(*MESSAGE_ID), MESSAGE_ID, "left_anti")


def replay_quarantine(spark: SparkSession, out: str, records: DataFrame) -> DataFrame:
    """Land the quarantined messages whose topic some catalog record gave, superseded or not; returns their readings.

    A sensor that moved may still send on its old topic.  The readings join the
    landed ones under ``out`` in a folder with the replay's number, and the
    messages leave the quarantine once they are recorded as replayed.  A replay
    that stops before that is done again under the same number, so nothing
    lands twice.
    """
    done = f"{out}/_replayed"
    last = spark.read.parquet(done).agg(F.max("replay")).first()[0] if path_exists(spark, done) else None
    number = (last or 0) + 1
    senders = accepted_records(records).select("topic", "sensor_id").distinct()
    held = quarantined_messages(spark, out).where("reason = 'unresolved_topic'")
    due = join_dimension(held, senders.select(F.col("topic").alias("key")).distinct(), "key", "left_semi")
    messages = due.withColumns({"key": F.col("key").cast("binary"), "value": F.col("value").cast("binary")})
    folder = f"{out}/readings/batch_id={-number}"
    decode_readings(messages, senders).write.mode("overwrite").parquet(folder)
    due.select(*MESSAGE_ID, F.lit(number).alias("replay")).write.mode("append").parquet(done)
    return conform_readings(spark.read.parquet(folder))


def compact_ledger(spark: SparkSession, out: str) -> None:
    """Store the ledger of a landing under ``out`` in fewer files, while the landing is stopped."""
    compact(spark, f"{out}/_ledger", LEDGER_SCHEMA, "orange")


class BadPayload(ValueError):
    """A strict landing met a message it cannot decode or resolve."""


def land_feed(spark: SparkSession, feed_path: str, catalog: DataFrame | Callable[[], DataFrame], out: str,
              trigger: dict | None = None, strict: bool = False, max_files_per_trigger: int = FILES_PER_TRIGGER) -> DataFrame:
    """Land the feed under ``out``: ``readings``, ``quarantine``, a ledger and a checkpoint.

    By default bad messages go to the quarantine with a reason and the stream
    runs on.  With ``strict`` the first trigger holding one stops the stream
    before it lands anything, so a restart after the fix resumes there.
    ``catalog`` may be a function that reads the catalog, called on every
    trigger, so that new sensors land without a restart.
    Returns the landed readings (37 columns).
    """
    ledger = f"{out}/_ledger"

    def land(batch: DataFrame, batch_id: int) -> None:
        current = catalog() if callable(catalog) else catalog
        fresh = new_messages(spark, batch, batch_id, ledger).persist()
        try:
            rejected = quarantine(fresh, current)
            first = rejected.select("partition", "offset", "reason").first() if strict else None
            if first is not None:
                raise BadPayload(f"message {first['partition']}/{first['offset']}: {first['reason']}")
            decode_readings(fresh, current).write.mode("overwrite").parquet(f"{out}/readings/batch_id={batch_id}")
            rejected.write.mode("overwrite").parquet(f"{out}/quarantine/batch_id={batch_id}")
            remember(fresh, batch_id, ledger)
        finally:
            fresh.unpersist()

    run(foreach_trigger(stream_feed(spark, feed_path, max_files_per_trigger=max_files_per_trigger), land, f"{out}/_checkpoint", "append", trigger))
    if not path_exists(spark, f"{out}/readings"):
        return spark.createDataFrame([], READINGS_SCHEMA)
    return conform_readings(spark.read.parquet(f"{out}/readings"))


def fill_gaps(spark: SparkSession, table: str, landed: DataFrame) -> DataFrame:
    """Append to the readings at ``table`` the landed ones that it lacks, and return them.

    A landed reading is lacking if the table has none of its sensor at its
    device time.  Only the table's readings in the time that the landed ones
    span are read.  A second call appends nothing.
    """
    missing = new_run_dir(spark, "missing-readings")
    first, last = landed.agg(F.min("TS"), F.max("TS")).first()
    known = read_readings(spark, table).where(F.col("TS").between(F.lit(first), F.lit(last))).select("sensor_id", "TS")
    landed.join(known, ["sensor_id", "TS"], "left_anti").select(*landed.columns).write.parquet(missing)
    rows = read_readings(spark, missing)
    rows.write.mode("append").parquet(table)
    return rows
