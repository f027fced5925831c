"""Reading the raw readings table.

Every reader checks the source against the 37-column readings layout before a
row is read: a missing column or one of another type fails at once, so a
mis-pointed job never writes a half-understood rollup.  Column names match
ignoring case, as they do in SQL databases that store the meter tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DoubleType, StringType, StructType

from meterflow.schema import READINGS_COLUMNS, READINGS_SCHEMA
from meterflow.sources.files import load_stream


class SchemaMismatch(ValueError):
    """A source does not have the declared readings layout."""


def _expected_type(name: str) -> DataType:
    return StringType() if name == "sensor_id" else DoubleType()


def check_readings_schema(schema: StructType) -> dict[str, str]:
    """Map each readings column to the source's own spelling of it.

    Raises :class:`SchemaMismatch` naming every missing or mistyped column.
    """
    by_lower: dict[str, list] = {}
    for f in schema.fields:
        by_lower.setdefault(f.name.lower(), []).append(f)
    problems, mapping = [], {}
    for name in READINGS_COLUMNS:
        found = by_lower.get(name.lower(), [])
        if not found:
            problems.append(f"missing column {name}")
        elif len(found) > 1:
            problems.append(f"column {name} appears {len(found)} times ignoring case")
        elif found[0].dataType != _expected_type(name):
            problems.append(
                f"column {name} is {found[0].dataType.simpleString()}, "
                f"expected {_expected_type(name).simpleString()}"
            )
        else:
            mapping[name] = found[0].name
    if problems:
        raise SchemaMismatch("readings source does not match the readings layout: " + "; ".join(problems))
    return mapping


def conform_readings(df: DataFrame) -> DataFrame:
    """Check ``df`` and return its readings columns in the declared order."""
    mapping = check_readings_schema(df.schema)
    return df.select(*[F.col(f"`{mapping[c]}`").alias(c) for c in READINGS_COLUMNS])


def read_readings(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Lazily read a readings table stored as files, schema checked up front."""
    return conform_readings(spark.read.format(fmt).load(path))


def read_readings_jdbc(
    spark: SparkSession,
    url: str,
    table: str,
    *,
    lower: float,
    upper: float,
    splits: int,
    properties: dict[str, str] | None = None,
) -> DataFrame:
    """Read a readings table over JDBC in ``splits`` parallel ranges of ``TS``.

    The bounds only divide the work: Spark's first range also takes rows
    below ``lower`` and null ``TS``, and the last range rows above ``upper``,
    so no row is lost.  Each range is one query with a pushed-down predicate.
    """
    if splits < 1:
        raise ValueError("splits must be at least 1")
    df = spark.read.jdbc(
        url,
        table,
        column="TS",
        lowerBound=int(lower),
        upperBound=int(upper) if upper > lower else int(lower) + 1,
        numPartitions=splits,
        properties=dict(properties or {}),
    )
    return conform_readings(df)


def stream_readings(spark: SparkSession, path: str, fmt: str = "parquet",
                    max_files_per_trigger: int | None = None) -> DataFrame:
    """Readings landing as files in ``path``, read as an unbounded stream."""
    reader = spark.readStream.format(fmt).schema(READINGS_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return conform_readings(load_stream(spark, reader, path))
