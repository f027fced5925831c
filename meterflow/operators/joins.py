"""Joins against small dimension tables (the sensor catalog, resume points).

A dimension is broadcast only after its row count has been checked against a
bound; above it the join falls back to a shuffle join, which Spark's adaptive
execution may still turn into a broadcast from measured sizes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Largest dimension, in rows, that is broadcast to every task.  A catalog row
# is about a hundred bytes, so this keeps a broadcast near 100 MB at most.
BROADCAST_ROW_LIMIT = 1_000_000


def join_dimension(
    facts: DataFrame,
    dimension: DataFrame,
    on: str | list[str] | Column,
    how: str = "inner",
    max_rows: int = BROADCAST_ROW_LIMIT,
) -> DataFrame:
    """Join ``facts`` to a dimension, broadcasting it only when provably small.

    Counting the dimension is one cheap job over a table many orders of
    magnitude smaller than the facts.
    """
    if dimension.isStreaming:
        return facts.join(dimension, on, how)
    small = dimension.limit(max_rows + 1).count() <= max_rows
    return facts.join(F.broadcast(dimension) if small else dimension, on, how)
