"""Hard negatives: rows of other labels that score just below an anchor's positives.

Vectors are stored in Parquet blocks of one label each, in the order of a
Hilbert curve, so that a block holds neighbours.  Beside its vectors a block
has a zone map: the least and greatest value of each dimension.  With interval
arithmetic these give the range of products that an anchor can have with any
vector of the block, and an anchor asks for a block only if that range meets
one of its windows of wanted scores.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterflow.llm.staging import map_batches, staged
from meterflow.operators.joins import join_dimension

BLOCK = 1 << 17  # vectors of a block
ASKING = 1 << 18  # anchors that ask one block at a time
CURVE_BITS = 4
CURVE_DIMENSIONS = 15  # the most widely spread ones, CURVE_BITS each


def hilbert_index(cells: np.ndarray, bits: int) -> np.ndarray:
    """Places along a Hilbert curve of rows of cell numbers below ``2**bits``; at most 63 bits in all."""
    x = cells.T.astype(np.int64).copy()
    for level in range(bits - 1, 0, -1):
        low = (1 << level) - 1
        for axis in x:
            upper = axis >> level & 1 == 1
            swap = np.where(upper, 0, (x[0] ^ axis) & low)
            x[0] ^= np.where(upper, low, swap)
            axis ^= swap
    for before, axis in zip(x[:-1], x[1:]):
        axis ^= before
    turn = np.zeros_like(x[0])
    for level in range(bits - 1, 0, -1):
        turn ^= np.where(x[-1] >> level & 1 == 1, (1 << level) - 1, 0)
    x ^= turn
    place = np.zeros_like(x[0])
    for level in range(bits - 1, -1, -1):
        for axis in x:
            place = place << 1 | axis >> level & 1
    return place


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


def _usable(vectors: DataFrame, scale: int) -> DataFrame:
    """Rows with an id, a label and finite components; these are scaled and rounded down."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return (vectors.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & (F.size("embedding") > 0)).where(finite)
            .select(F.col("vec_id").cast("long"), F.col("label").cast("long"), F.transform("embedding", lambda x: F.floor(x.cast("double") * scale)).alias("v"), F.size("embedding").alias("width")))


def _spreads(rows: DataFrame) -> dict[int, tuple[np.ndarray, np.ndarray]]:
    """For each width of vectors, the mean and standard deviation of every dimension."""

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            widths = batch["width"].to_numpy(zero_copy_only=False)
            for width in np.unique(widths).tolist():
                x = _matrix(batch["v"].filter(pa.array(widths == width)), width).astype(float)
                yield pa.RecordBatch.from_pydict({"width": pa.array([width], pa.int32()), "n": [float(len(x))], "total": [x.sum(0)], "squares": [(x * x).sum(0)]})

    parts = map_batches(rows.select("v", "width"), sums, "width int, n double, total array<double>, squares array<double>")
    dims = parts.select("width", "n", F.posexplode(F.arrays_zip("total", "squares")).alias("dim", "s"))
    found = {}
    for r in dims.groupBy("width", "dim").agg(F.sum("n").alias("n"), F.sum("s.total").alias("t"), F.sum("s.squares").alias("q")).orderBy("width", "dim").toLocalIterator():
        mean = r["t"] / r["n"]
        found.setdefault(r["width"], []).append((mean, max(r["q"] / r["n"] - mean * mean, 0.0) ** 0.5))
    return {width: tuple(np.array(pairs).T) for width, pairs in found.items()}


def _along_curve(rows: DataFrame) -> DataFrame:
    """Add each vector's place on the ``curve`` through its most widely spread dimensions."""
    spreads = _spreads(rows)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            widths, curve = batch["width"].to_numpy(zero_copy_only=False), np.zeros(batch.num_rows, np.int64)
            for width in np.unique(widths).tolist():
                mean, spread = spreads[width]
                dims = np.argsort(-spread, kind="stable")[:CURVE_DIMENSIONS]
                x = _matrix(batch["v"].filter(pa.array(widths == width)), width)[:, dims]
                cells = ((x - mean[dims]) / np.maximum(spread[dims], 1e-9) / 4 + 0.5) * (1 << CURVE_BITS)
                curve[widths == width] = hilbert_index(np.clip(cells, 0, (1 << CURVE_BITS) - 1), CURVE_BITS)
            yield batch.append_column("curve", pa.array(curve))

    return map_batches(rows, place, "vec_id long, label long, v array<long>, width int, curve long")


def _blocks(rows: DataFrame, size: int) -> DataFrame:
    """The vectors in blocks of one label, each with its zone map: ``low`` and ``high``."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, held = None, []

        def block() -> pa.RecordBatch:
            ids, x = (np.concatenate(part) for part in zip(*held))
            return pa.RecordBatch.from_pydict({"width": pa.array([key[0]], pa.int32()), "label": [key[1]], "low": [x.min(0)], "high": [x.max(0)], "ids": [ids.tobytes()], "vectors": [x.tobytes()]})

        for batch in batches:
            keys = np.stack([batch[c].to_numpy(zero_copy_only=False).astype(np.int64) for c in ("width", "label")], axis=1)
            ends = np.append(np.flatnonzero((keys[1:] != keys[:-1]).any(axis=1)) + 1, batch.num_rows)
            for at, end in zip(np.append(0, ends[:-1]).tolist(), ends.tolist()):
                while at < end:
                    if held and (tuple(keys[at].tolist()) != key or sum(len(i) for i, _ in held) >= size):
                        yield block()
                        held = []
                    key = tuple(keys[at].tolist())
                    n = min(end - at, size - sum(len(i) for i, _ in held))
                    part = batch.slice(at, n)
                    held.append((part["vec_id"].to_numpy(), _matrix(part["v"], key[0])))
                    at += n
        if held:
            yield block()

    order = ["width", "label", "curve", "vec_id"]
    dealt = rows.repartitionByRange(rows.count() // size + 1, *order).sortWithinPartitions(*order)
    packed = map_batches(dealt, pack, "width int, label long, low array<long>, high array<long>, ids binary, vectors binary")
    return packed.withColumn("block", F.monotonically_increasing_id())


def _products(a: np.ndarray, x: np.ndarray) -> Iterator[np.ndarray]:
    """Exact products of each row of ``a`` with all rows of ``x``."""
    largest = float(max(np.abs(a).max(initial=0), np.abs(x).max(initial=0)))
    exact = float if largest**2 * x.shape[1] < 2**53 else object
    x, step = x.astype(exact).T, max(1, (1 << 22) // len(x))
    for at in range(0, len(a), step):
        yield from (a[at : at + step].astype(exact) @ x).astype(np.int64)


def _highest(scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """The places of the ``k`` highest scores, ties to smaller ids."""
    places = np.arange(len(scores))
    if len(scores) > 4 * k:
        places = np.flatnonzero(scores >= np.partition(scores, -k)[-k])
    return places[np.lexsort((ids[places], -scores[places]))[:k]]


def _ask(blocks: DataFrame, questions: DataFrame, k: int, anchors: int) -> DataFrame:
    """For each question the ``k`` highest products with vectors of the blocks it asks, within its windows.

    ``questions`` has the anchor's ``vec_id`` and ``v``, the ``block`` and
    ``windows``: each with a number and its least and greatest score.
    """
    parts = anchors // ASKING + 1

    def answer(block: pa.Table, asked: pa.Table) -> pa.Table:
        out = []
        if block.num_rows and asked.num_rows:
            ids, width = np.frombuffer(block["ids"][0].as_py(), np.int64), block["width"][0].as_py()
            x = np.frombuffer(block["vectors"][0].as_py(), np.int64).reshape(-1, width)
            a = _matrix(asked["v"].combine_chunks(), width)
            for own, windows, scores in zip(asked["vec_id"].to_pylist(), asked["windows"].to_pylist(), _products(a, x)):
                near = np.flatnonzero((scores >= min(w["least"] for w in windows)) & (ids != own))
                near_scores, near_ids = scores[near], ids[near]
                for w in windows:
                    inside = np.flatnonzero((near_scores >= w["least"]) & (near_scores <= w["most"]))
                    for i in inside[_highest(near_scores[inside], near_ids[inside], k)]:
                        out.append((own, w["number"], int(near_ids[i]), int(near_scores[i])))
        return pa.table({n: pa.array([r[i] for r in out], pa.int64()) for i, n in enumerate(("anchor_id", "number", "vec_id", "score"))})

    dealt = blocks.select("block", "width", "ids", "vectors", F.explode(F.sequence(F.lit(0), F.lit(parts - 1))).alias("part"))
    asked = questions.select(F.col("block").alias("asked"), F.pmod(F.xxhash64("vec_id"), F.lit(parts)).cast("int").alias("part"), "vec_id", "v", "windows")
    found = dealt.groupBy("block", "part").cogroup(asked.groupBy("asked", "part")).applyInArrow(answer, "anchor_id long, number long, vec_id long, score long")
    rank = F.row_number().over(Window.partitionBy("anchor_id", "number").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k)


def _reach(outer: str) -> Column:
    """The least or greatest product that ``v`` can have with a vector of the zone."""
    pick = F.greatest if outer == "high" else F.least
    sides = F.zip_with("low", "high", lambda a, b: F.struct(a.alias("a"), b.alias("b")))
    return F.aggregate(F.zip_with("v", sides, lambda x, s: pick(x * s["a"], x * s["b"])), F.lit(0).cast("long"), lambda t, x: t + x)


def mine(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 5, least_percent: int = 80, scale: int = 256, block: int = BLOCK) -> DataFrame:
    """For each anchor and each of its positives, the hardest negatives.

    Rows have ``vec_id``, ``embedding`` and ``label``; components are multiplied
    by ``scale`` and rounded down, so that products are exact.  An anchor's
    positives are the ``positives`` highest-scoring other rows of its label, its
    negatives rows of other labels that score from ``least_percent`` to 100
    percent of the positive.  Ties go to smaller ids, and fewer rows are given
    where there are no more.  Rows without id or label, and vectors that are
    null, empty or hold a null or non-finite component, take no part.  Vectors
    are compared with those of equal width.  Rows that repeat an id are never
    each other's partners.  Returns ``anchor_id, positive_id, rank,
    negative_id, positive_score, negative_score``.
    """
    rows = staged(_along_curve(staged(_usable(vectors, scale), "vectors")), "vectors-on-curve")
    blocks = staged(_blocks(rows, block), "vector-blocks")
    zones = blocks.select("block", "width", F.col("label").alias("block_label"), "low", "high")
    # An id that is repeated asks once for each of its different rows, so its rows get one answer.
    anchors = rows.where(is_anchor).select("vec_id", "label", "v", "width").dropDuplicates(["vec_id"])
    anchors = staged(anchors, "anchors")
    n = anchors.count()
    all_scores = F.array(F.struct(F.lit(0).cast("long").alias("number"), F.lit(-(1 << 62)).alias("least"), F.lit(1 << 62).alias("most")))
    own = join_dimension(anchors.withColumnRenamed("label", "block_label"), zones.select("block", "width", "block_label"), ["width", "block_label"])
    near = staged(_ask(blocks, own.withColumn("windows", all_scores), positives, n), "positives")
    window = F.struct(F.col("rank").cast("long").alias("number"), F.ceil(F.col("score") * least_percent / 100).alias("least"), F.col("score").alias("most"))
    windows = near.where("score >= 0").groupBy(F.col("anchor_id").alias("vec_id")).agg(F.collect_list(window).alias("windows"))
    asking = anchors.join(windows, "vec_id")
    meets = F.exists("windows", lambda w: (w["least"] <= F.col("reach_high")) & (w["most"] >= F.col("reach_low")))
    wanted = join_dimension(asking.withColumnRenamed("width", "own_width"), zones, (F.col("own_width") == F.col("width")) & (F.col("label") != F.col("block_label")), max_rows=100_000)
    questions = wanted.withColumns({"reach_low": _reach("low"), "reach_high": _reach("high")}).where(meets)
    found = _ask(blocks, questions, negatives, n)
    chosen = near.select("anchor_id", F.col("rank").cast("long").alias("number"), F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score"))
    return found.join(chosen, ["anchor_id", "number"]).select("anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
