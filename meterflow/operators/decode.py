"""Decoding the broker feed into readings.

A message's key is its sensor topic and its value a payload of 35 numbers.
Decoding is pure column work (one regex check, one split, casts), so it runs
inside Spark's generated code on batch dumps and live streams alike.  Topics
resolve to sensor ids through the current catalog; messages that cannot be
decoded or resolved are kept apart with a reason instead of stopping a job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterflow.functions.payload import field_value, payload_is_valid, payload_reason
from meterflow.functions.time import arrival_epoch
from meterflow.operators.joins import join_dimension
from meterflow.schema import BARE_PAYLOAD_COLUMNS, PAYLOAD_FIELDS, READINGS_COLUMNS

MESSAGE_ID = ["topic", "partition", "offset"]


def message_decode(feed: DataFrame) -> DataFrame:
    """Key and value decoded from UTF-8 bytes, with partition, offset and timestamp."""
    return feed.select(
        F.col("key").cast("string").alias("key"),
        F.col("value").cast("string").alias("value"),
        "partition", "offset", "timestamp",
    )


def with_topic_text(feed: DataFrame) -> DataFrame:
    """Adds ``sensor_topic``, the key read as UTF-8 text (null for a null key)."""
    return feed.withColumn("sensor_topic", F.col("key").cast("string"))


def topic_filter(feed: DataFrame, topic: str) -> DataFrame:
    """Payload text of the messages whose key is exactly ``topic``.

    The comparison is on the raw key bytes, which a columnar scan can use to
    skip data; null keys never match.
    """
    wanted = F.lit(bytearray(topic.encode("utf-8")))
    return feed.where(F.col("key") == wanted).select(F.col("value").cast("string").alias("value"))


def _fields(values: DataFrame, names: list[str]) -> DataFrame:
    return values.select(*[c for c in values.columns if c != "_f"],
                         *[field_value(F.col("_f"), i).alias(n) for i, n in enumerate(names)])


def _valid_split(feed: DataFrame, *keep) -> DataFrame:
    # One regex check as a filter, then one split: each payload is scanned by
    # the validity pattern exactly once.
    text = F.col("value").cast("string")
    valid = feed.where(payload_is_valid(text))
    return valid.select(*keep, F.split(text, ",", -1).alias("_f"))


def decode_payloads(feed: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Valid payloads split into 35 doubles; device time is named ``timestamp``.

    Invalid payloads give no row.  Columns named in ``keep`` are carried along.
    """
    return _fields(_valid_split(feed, *keep), BARE_PAYLOAD_COLUMNS)


def decoded_messages(feed: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Messages with a valid payload: topic text, arrival seconds and the 35 fields.

    Columns named in ``keep`` are carried along.
    """
    parsed = _valid_split(
        feed, *keep,
        F.col("key").cast("string").alias("sensor_topic"),
        arrival_epoch("timestamp").alias("TS_RECV"),
    )
    return _fields(parsed, PAYLOAD_FIELDS)


def resolve(decoded: DataFrame, catalog: DataFrame) -> DataFrame:
    """Readings rows for decoded messages whose topic a current sensor holds.

    A message lands once for every sensor holding its topic.
    """
    sensors = catalog.select(F.col("topic").alias("sensor_topic"), "sensor_id")
    joined = join_dimension(decoded, sensors, "sensor_topic", "inner")
    return joined.select(*READINGS_COLUMNS)


def decode_readings(feed: DataFrame, catalog: DataFrame) -> DataFrame:
    """Payloads as 37-column readings, sensor id from the catalog, repeats kept."""
    return resolve(decoded_messages(feed), catalog)


def payload_rejects(feed: DataFrame) -> DataFrame:
    """Messages whose payload cannot be decoded, with the first reason that applies."""
    text = F.col("value").cast("string")
    out = feed.select(
        "partition", "offset",
        F.col("key").cast("string").alias("key"),
        text.alias("value"),
        payload_reason(text).alias("reason"),
    )
    return out.where(F.col("reason").isNotNull())


def topic_lookup(feed: DataFrame, catalog: DataFrame) -> DataFrame:
    """Each message with the current sensor holding its topic, or null."""
    msgs = feed.select("partition", "offset", F.col("key").cast("string").alias("topic"))
    sensors = catalog.select("topic", "sensor_id")
    return join_dimension(msgs, sensors, "topic", "left").select(
        "partition", "offset", "topic", "sensor_id"
    )


def unresolved_messages(feed: DataFrame, catalog: DataFrame) -> DataFrame:
    """Per topic, well-formed messages that no current sensor holds."""
    valid = feed.where(payload_is_valid(F.col("value").cast("string"))).select(
        F.col("key").cast("string").alias("topic"), "timestamp"
    )
    unknown = join_dimension(valid, catalog.select("topic"), "topic", "left_anti")
    return unknown.groupBy("topic").agg(
        F.count(F.lit(1)).alias("messages"),
        F.min("timestamp").alias("first_seen"),
        F.max("timestamp").alias("last_seen"),
    )


def arrival_seconds(feed: DataFrame) -> DataFrame:
    """Each message's arrival timestamp as epoch seconds with milliseconds."""
    return feed.select("partition", "offset", "timestamp",
                       arrival_epoch("timestamp").alias("TS_RECV"))


def drop_redelivered(feed: DataFrame) -> DataFrame:
    """One copy of each message, identified by topic, partition and offset."""
    return feed.dropDuplicates(MESSAGE_ID)
