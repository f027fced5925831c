"""Tables that a job writes once and reads several times, and Python work on Arrow batches."""

from __future__ import annotations

import tempfile
import zipfile
from collections.abc import Callable, Iterator
from pathlib import Path

import pyarrow as pa
from pyspark import SparkContext
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

import meterflow
from meterflow.workspace import new_run_dir

_shipped: set[str] = set()


def staged(frame: DataFrame, name: str) -> DataFrame:
    """``frame`` as a Parquet table in the shared checkpoint folder.

    The work behind it is done once, and a lost executor costs later steps no
    more than the tasks it was running.
    """
    path = new_run_dir(frame.sparkSession, name)
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def map_batches(frame: DataFrame, function: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]], schema: str | StructType) -> DataFrame:
    """``frame.mapInArrow`` with this package at hand on every executor."""
    _ship(frame.sparkSession.sparkContext)
    return frame.mapInArrow(function, schema)


def _ship(context: SparkContext) -> None:
    """Have Spark send the package's modules to the executors, once for each application."""
    if context.applicationId in _shipped:
        return
    package = Path(meterflow.__file__).parent
    path = f"{tempfile.mkdtemp(prefix='package-')}/{package.name}.zip"
    with zipfile.ZipFile(path, "w") as out:
        for module in sorted(package.rglob("*.py")):
            out.write(module, module.relative_to(package.parent))
    context.addPyFile(path)
    _shipped.add(context.applicationId)
