"""Exact top-k search by inner product with a table of distances to pivots.

For a pivot p, a query q and a vector x, |d(q, p) - d(x, p)| is at most d(q, x).
The greatest of these lower bounds over all pivots caps the inner product,
since 2qx = |q|^2 + |x|^2 - d(q, x)^2.  A query's candidates are evaluated in
the order of their caps, until no cap reaches the k-th best product so far.

Queries and vectors are dealt into blocks, and each pair of blocks is searched
on its own; the best of all blocks are then ranked.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterflow.llm.staging import map_batches, staged

PIVOTS = 48
QUERY_BLOCK = 10_000
VECTOR_BLOCK = 20_000
_STEP = 512  # candidates evaluated between two looks at the bound


def _usable(vectors: DataFrame, scale: int) -> DataFrame:
    """Vectors of finite components, each scaled and rounded down to an integer."""
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale))
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vectors.where(F.col("embedding").isNotNull() & F.col("vec_id").isNotNull()).where(finite).select(F.col("vec_id").cast("long"), whole.alias("v"), F.size("embedding").alias("width"))


def _matrix(column: pa.Array) -> np.ndarray:
    values = column.flatten().to_numpy(zero_copy_only=False)
    return values.reshape(len(column), -1) if len(column) else np.zeros((0, 0), values.dtype)


def _spread(vectors: np.ndarray, n: int) -> np.ndarray:
    """Up to ``n`` of the vectors, each as far as possible from those before it."""
    chosen, far = [], np.full(len(vectors), np.inf)
    for _ in range(min(n, len(vectors))):
        chosen.append(int(far.argmax()))
        far = np.minimum(far, ((vectors - vectors[chosen[-1]]) ** 2).sum(axis=1))
    return vectors[chosen]


def _with_distances(vectors: DataFrame, pivots: dict[int, np.ndarray]) -> DataFrame:
    """Add each vector's distances to the pivots of its width."""

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            widths = batch["width"].to_numpy(zero_copy_only=False)
            for width in np.unique(widths):
                part = batch.filter(pa.array(widths == width))
                x = _matrix(part["v"]).astype(float)
                far = np.sqrt(np.stack([((x - p) ** 2).sum(axis=1) for p in pivots[int(width)]], axis=1))
                yield part.append_column("far", pa.array(list(far), pa.list_(pa.float64())))

    return map_batches(vectors, measure, "vec_id long, v array<long>, width int, far array<double>")


def _best(q: np.ndarray, own: int, ids: np.ndarray, x: np.ndarray, cap: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` vectors other than ``own`` with the highest products, ties to smaller ids."""
    best_ids, best = np.zeros(0, np.int64), np.zeros(0, x.dtype)
    left = np.flatnonzero(ids != own)
    while len(left):
        if len(left) > _STEP:
            split = np.argpartition(-cap[left], _STEP)
            now, left = left[split[:_STEP]], left[split[_STEP:]]
        else:
            now, left = left, left[:0]
        best_ids, best = np.concatenate((best_ids, ids[now])), np.concatenate((best, x[now] @ q))
        order = np.lexsort((best_ids, -best))[:k]
        best_ids, best = best_ids[order], best[order]
        if len(best) == k:
            left = left[cap[left] >= best[-1]]
    return best_ids, best


def top_k(vectors: DataFrame, is_query: Column, k: int = 10, scale: int = 1024) -> DataFrame:
    """For each query its ``k`` highest inner products with other rows: ``query_id, rank, vec_id, score``.

    Components are multiplied by ``scale`` and rounded down, so products are
    exact integers.  Ties go to the smaller ``vec_id``; a query with fewer than
    ``k`` other vectors gets them all.  Vectors that are null or hold a null or
    non-finite component take no part, and vectors are only compared with those
    of equal width.
    """
    usable = staged(_usable(vectors, scale), "vectors")
    widths = [w for (w,) in usable.select("width").distinct().collect()]
    pivots = {}
    for width in widths:
        some = usable.where(F.col("width") == width).orderBy(F.xxhash64("vec_id")).limit(20 * PIVOTS).select("v").collect()
        pivots[width] = _spread(np.array([v for (v,) in some], float), PIVOTS)
    table = staged(_with_distances(usable, pivots), "pivot-distances")
    queries = table.where(is_query)
    query_blocks, blocks = queries.count() // QUERY_BLOCK + 1, table.count() // VECTOR_BLOCK + 1

    def dealt(rows: DataFrame, own: str, parts: int, other: str, copies: int, role: int) -> DataFrame:
        return rows.select("*", F.pmod(F.xxhash64("vec_id"), F.lit(parts)).alias(own), F.explode(F.sequence(F.lit(0).cast("long"), F.lit(copies - 1).cast("long"))).alias(other), F.lit(role).alias("role"))

    cells = dealt(queries, "query_block", query_blocks, "block", blocks, 0).unionByName(dealt(table, "block", blocks, "query_block", query_blocks, 1))

    def search(table: pa.Table) -> pa.Table:
        role = table["role"].to_numpy()
        sides = []
        for side in (0, 1):
            part = table.filter(pa.array(role == side)).combine_chunks()
            sides.append((part["vec_id"].to_numpy(), *(_matrix(part[c].combine_chunks()) for c in ("v", "far"))))
        (query_ids, q, q_far), (ids, x, x_far) = sides
        out = []
        if len(query_ids) and len(ids):
            longest = max(np.abs(q).max(initial=0), np.abs(x).max(initial=0))
            kind = float if float(longest) ** 2 * x.shape[1] < 2**53 else object  # both are exact
            q, x = q.astype(kind), x.astype(kind)
            x_size, q_size = (x * x).sum(axis=1).astype(float), (q * q).sum(axis=1).astype(float)
            x_far = np.ascontiguousarray(x_far.T)
            for i, own in enumerate(query_ids):
                bound = np.zeros(len(ids))
                for p, far in enumerate(x_far):
                    np.maximum(bound, np.abs(far - q_far[i, p]), out=bound)
                cap = (q_size[i] + x_size - bound * bound) / 2
                cap += 1e-9 * (q_size[i] + x_size) + 1  # room for rounding
                best_ids, best = _best(q[i], own, ids, x, cap, k)
                out += [(int(own), int(a), int(b)) for a, b in zip(best_ids, best)]
        return pa.table({name: pa.array([r[c] for r in out], pa.int64()) for c, name in enumerate(("query_id", "vec_id", "score"))})

    found = cells.groupBy("width", "query_block", "block").applyInArrow(search, "query_id long, vec_id long, score long")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
