"""Placing rows on shards through a permutation-filled lookup table.

Every shard walks the slots of a prime-sized table in its own pseudo-random
order.  The shards take turns, each claiming its next free slot, until the
table is full; a row's key hashes to a slot, and the slot names the shard.
Shards get equal shares to within one slot, and adding or removing a shard
moves few rows besides those that must move.
"""

from __future__ import annotations

from collections.abc import Sequence

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TABLE_SIZE = 65_537


def _prime(n: int) -> bool:
    return n > 1 and all(n % d for d in range(2, int(n**0.5) + 1))


def slot_owners(shards: Sequence[str], size: int = TABLE_SIZE) -> list[int]:
    """For each slot of the table, the index of the shard that claimed it."""
    if not _prime(size):
        raise ValueError(f"the table size must be prime, so that every shard's order visits all slots: {size}")
    if not 0 < len(shards) <= size:
        raise ValueError(f"between 1 and {size} shards can share the table, not {len(shards)}")
    owners = [-1] * size
    at = [xxhash.xxh64_intdigest(name, seed=1) % size for name in shards]
    step = [xxhash.xxh64_intdigest(name, seed=2) % (size - 1) + 1 for name in shards]
    free = size
    while True:
        for shard, skip in enumerate(step):
            slot = at[shard]
            while owners[slot] >= 0:
                slot = (slot + skip) % size
            owners[slot] = shard
            at[shard] = slot
            free -= 1
            if not free:
                return owners


def place(rows: DataFrame, shards: int = 512, key: str = "doc_id", size: int = TABLE_SIZE) -> DataFrame:
    """Every row with the number of its ``shard``, an int from 0.

    Rows with equal keys share a shard.  Rows without a key are spread by their
    other columns, so many of them don't fill one shard.  A column that is
    already named ``shard`` is replaced.  The lookup table has ``size`` short
    rows whatever the data's size, so it is broadcast and the rows don't move.
    """
    spark = rows.sparkSession
    rows = rows.drop("shard")
    owners = slot_owners([f"shard-{i}" for i in range(shards)], size)
    table = spark.createDataFrame(pa.table({"_slot": pa.array(range(size), pa.int32()), "shard": pa.array(owners, pa.int32())}))
    keyed = rows.select(F.struct("*").alias("_row"), _slot(rows, key, size).alias("_slot"))
    return keyed.join(F.broadcast(table), "_slot").select("_row.*", "shard")


def _slot(rows: DataFrame, key: str, size: int) -> Column:
    whole = F.xxhash64(*[rows[c] for c in rows.columns])
    return F.pmod(F.when(rows[key].isNull(), whole).otherwise(F.xxhash64(rows[key])), F.lit(size)).cast("int")


def write_shards(placed: DataFrame, path: str) -> None:
    """Write one folder per shard; a shard with many rows is written by several tasks."""
    placed.hint("rebalance", "shard").write.partitionBy("shard").parquet(path)
