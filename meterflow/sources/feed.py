"""The live broker feed: messages as a Kafka source delivers them.

Batch and streaming readers return the same columns (``key``, ``value``,
``topic``, ``partition``, ``offset``, ``timestamp``, ``timestampType``), so
every operator downstream works on a table dump, a landed file stream or a
live Kafka subscription alike.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from meterflow.schema import FEED_SCHEMA
from meterflow.sources.files import load_stream


def read_feed(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """A landed dump of the feed as a batch table."""
    return spark.read.format(fmt).schema(FEED_SCHEMA).load(path)


def stream_feed(spark: SparkSession, path: str, fmt: str = "parquet",
                max_files_per_trigger: int | None = None) -> DataFrame:
    """Feed messages landing as files in ``path``, read as an unbounded stream."""
    reader = spark.readStream.format(fmt).schema(FEED_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return load_stream(spark, reader, path)


def kafka_stream(spark: SparkSession, bootstrap_servers: str, topic: str = "data",
                 starting_offsets: str = "earliest", **options: str) -> DataFrame:
    """Subscribe to the broker topic that carries every sensor.

    Needs Spark's Kafka connector on the classpath.  The result has the
    Kafka source's own columns, the same as :func:`stream_feed`.
    """
    reader = (spark.readStream.format("kafka")
              .option("kafka.bootstrap.servers", bootstrap_servers)
              .option("subscribe", topic)
              .option("startingOffsets", starting_offsets))
    for k, v in options.items():
        reader = reader.option(k, v)
    return reader.load()
