"""Storing a record that grows by small appends in fewer files.

The rows are first copied beside the record, then put in its place.  A copy
whose swap was cut short is put in place before the record is next read, so a
stop loses no entry.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from meterflow.sources.files import path_exists


def _copy(path: str) -> str:
    return f"{path.rstrip('/')}.compact"


def _write(rows: DataFrame, path: str, partition: str | None) -> None:
    writer = rows.hint("rebalance", *[c for c in [partition] if c]).write.mode("overwrite")
    (writer.partitionBy(partition) if partition else writer).parquet(path)


def _mark(spark: SparkSession, path: str, whole: bool) -> None:
    """Say whether the copy is whole and still to be put in place; the marker has a row if so."""
    spark.range(int(whole)).coalesce(1).write.mode("overwrite").parquet(f"{_copy(path)}/whole")


def finish_compaction(spark: SparkSession, path: str, schema: StructType | str, partition: str | None = None) -> None:
    """Put a whole copy in the record's place if a compaction stopped before that."""
    marker = f"{_copy(path)}/whole"
    if path_exists(spark, marker) and not spark.read.schema("id long").parquet(marker).isEmpty():
        _write(spark.read.schema(schema).parquet(f"{_copy(path)}/rows"), path, partition)
        _mark(spark, path, whole=False)


def compact(spark: SparkSession, path: str, schema: StructType | str, partition: str | None = None) -> None:
    """Rewrite the record at ``path`` with its distinct rows in few files, while nothing else writes to it.

    ``schema`` is the record's, as one without rows may have no files to tell it.
    """
    finish_compaction(spark, path, schema, partition)
    if path_exists(spark, path):
        _write(spark.read.schema(schema).parquet(path).distinct(), f"{_copy(path)}/rows", partition)
        _mark(spark, path, whole=True)
        finish_compaction(spark, path, schema, partition)
