"""The sensor catalog as fetched: pages whose bodies are JSON arrays."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from meterflow.schema import CATALOG_PAGES_SCHEMA


def read_catalog_pages(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Fetched catalog pages: ``page_id``, ``fetched_at`` and the JSON ``body``."""
    return spark.read.format(fmt).schema(CATALOG_PAGES_SCHEMA).load(path)
