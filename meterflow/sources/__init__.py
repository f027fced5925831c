"""Readers and writers at the edges of the library: files, JDBC and message feeds."""

from meterflow.sources.catalog import read_catalog_pages
from meterflow.sources.feed import kafka_stream, read_feed, stream_feed
from meterflow.sources.readings import (
    check_readings_schema,
    read_readings,
    read_readings_jdbc,
    stream_readings,
)
from meterflow.sources.tables import append_jdbc, read_rollups

__all__ = [
    "append_jdbc",
    "check_readings_schema",
    "kafka_stream",
    "read_catalog_pages",
    "read_feed",
    "read_readings",
    "read_readings_jdbc",
    "read_rollups",
    "stream_feed",
    "stream_readings",
]
