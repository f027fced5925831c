"""Sinks for streaming queries, each safe to restart from its checkpoint.

* :func:`complete_to_table` keeps a table equal to the latest full result of
  a complete-mode query; every trigger overwrites it, so a replayed trigger
  rewrites the same content.
* :func:`append_to_table` writes each trigger into its own ``batch_id=N``
  folder with overwrite, so a trigger replayed after a failure replaces its
  own earlier attempt instead of adding to it.
* :func:`to_console` prints each trigger, untruncated.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery


def _start(df: DataFrame, checkpoint: str, mode: str, fn: Callable, trigger: dict | None) -> StreamingQuery:
    writer = df.writeStream.outputMode(mode).option("checkpointLocation", checkpoint).foreachBatch(fn)
    writer = writer.trigger(**(trigger or {"availableNow": True}))
    return writer.start()


def complete_to_table(df: DataFrame, path: str, checkpoint: str, trigger: dict | None = None,
                      finish: Callable[[DataFrame], DataFrame] = lambda batch: batch) -> StreamingQuery:
    """Run a complete-mode query whose sink is the table at ``path``.

    ``finish`` shapes each trigger's result, for example by a join with a table as it is by then.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        finish(batch).write.mode("overwrite").parquet(path)

    return _start(df, checkpoint, "complete", write, trigger)


def append_to_table(df: DataFrame, path: str, checkpoint: str, mode: str = "append", trigger: dict | None = None,
                    finish: Callable[[DataFrame], DataFrame] = lambda batch: batch) -> StreamingQuery:
    """Run a query in ``mode`` and keep every trigger's rows, shaped by ``finish``, under ``path``."""
    def write(batch: DataFrame, batch_id: int) -> None:
        finish(batch).write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}")

    return _start(df, checkpoint, mode, write, trigger)


def foreach_trigger(df: DataFrame, fn: Callable[[DataFrame, int], None], checkpoint: str,
                    mode: str = "append", trigger: dict | None = None) -> StreamingQuery:
    """Run ``fn(batch, batch_id)`` on every trigger; ``fn`` must be idempotent per batch id."""
    return _start(df, checkpoint, mode, fn, trigger)


def to_console(df: DataFrame, checkpoint: str, mode: str = "complete", trigger: dict | None = None) -> StreamingQuery:
    """Print every row of every trigger's result as a line of JSON, nothing cut.

    Rows are fetched one partition at a time, so the result may be larger than
    the memory of Spark's driver.
    """
    def show(batch: DataFrame, batch_id: int) -> None:
        print(f"-- trigger {batch_id}")
        for (line,) in batch.select(F.to_json(F.struct("*"), {"ignoreNullFields": "false"})).toLocalIterator():
            print(line)

    return _start(df, checkpoint, mode, show, trigger)


def run(query: StreamingQuery, timeout: float | None = None) -> StreamingQuery:
    """Wait for a query (started with an ``availableNow`` trigger) to finish."""
    query.awaitTermination(timeout)
    if query.exception() is not None:
        raise query.exception()
    return query


def read_batches(spark: SparkSession, path: str) -> DataFrame:
    """The rows an :func:`append_to_table` sink holds, without the batch column."""
    df = spark.read.parquet(path)
    return df.drop("batch_id")
