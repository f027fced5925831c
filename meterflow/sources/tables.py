"""The rollup target table: reading it and appending to it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterflow.schema import ROLLUP_COLUMNS, ROLLUP_SCHEMA


def read_rollups(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Read a rollup table stored as files; an absent path reads as empty."""
    try:
        df = spark.read.format(fmt).load(path)
    except Exception as exc:  # an empty target has no files yet
        if "PATH_NOT_FOUND" in str(exc) or "UNABLE_TO_INFER_SCHEMA" in str(exc):
            return spark.createDataFrame([], ROLLUP_SCHEMA)
        raise
    return df.select(*[F.col(c) for c in ROLLUP_COLUMNS])


def append_jdbc(df: DataFrame, url: str, table: str, properties: dict[str, str] | None = None) -> None:
    """Append rollup rows to a database table; sensor ids may have any length."""
    df.select(*ROLLUP_COLUMNS).write.jdbc(url, table, mode="append", properties=dict(properties or {}))
