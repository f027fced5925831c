"""Mixing sources to target weights by weighted fair queueing.

Each source's documents are put in a shuffled order and repeated as often as
its target asks for.  A copy finishes at the virtual time at which its source,
served at a rate equal to its target, has handed out all its words up to and
including the copy.  In order of finish time, the copies of all sources
interleave by weight; the mix is that order, cut where the word budget ends.

Sizes, sums and times are computed on narrow rows.  No step needs a source's
documents in one task: running totals are taken within slices of the shuffled
order and over the slices' totals.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterflow.llm.staging import staged
from meterflow.operators.joins import join_dimension

WORD = r"[^\x20\x09-\x0D]+"
SLICE_BITS = 10  # a source's shuffled order is cut into 2**10 slices
TICKS = 4096  # parts of a unit of virtual time, and parts of a part


class Mix(NamedTuple):
    """``sizes``: a row per document; ``sources``: a row per source, with its target and where its share ends."""

    sizes: DataFrame
    sources: DataFrame


def _source_key(rows: DataFrame) -> list[Column]:
    return [F.coalesce(rows["source"], F.lit("")).alias("_name"), rows["source"].isNull().alias("_none")]


def _shuffle_key(rows: DataFrame, seed: int) -> Column:
    return F.xxhash64(rows["doc_id"], F.lit(seed)).alias("_key")


def source_targets(sizes: DataFrame, weights: Sequence[float], max_repeats: int) -> DataFrame:
    """A row per source with its ``source_size`` and ``target`` in words.

    Sources in code point order, the null source last, take the weights in
    turn.  The targets share all words by weight.  No target exceeds
    ``max_repeats`` times its source; what that leaves over goes to the other
    sources by weight.  One row per source passes through one task.
    """
    totals = sizes.groupBy("_name", "_none").agg(F.sum("size").alias("source_size"))
    rank = F.row_number().over(Window.orderBy("_none", "_name")) - 1
    totals = totals.withColumn("_weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), rank % len(weights) + 1))
    limit = F.col("source_size") * float(max_repeats)
    order = Window.orderBy(limit / F.col("_weight"), "_none", "_name")
    # The level is the words per unit of weight.  With the sources in the order in which they reach
    # their limits, it rises while sources below it are set to their limits and falls after that.
    level = (F.sum("source_size").over(Window.partitionBy()) - F.coalesce(F.sum(limit).over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))) / F.sum("_weight").over(order.rowsBetween(0, Window.unboundedFollowing))
    return (totals.withColumn("_level", level)
            .withColumn("_level", F.max("_level").over(Window.partitionBy()))
            .withColumn("target", F.least(limit, F.col("_weight") * F.col("_level")))
            .select("_name", "_none", "source_size", "target"))


def _finish_times(sizes: DataFrame, targets: DataFrame, max_repeats: int) -> DataFrame:
    """A row per copy that the mix may take, with its virtual finish time."""
    sizes = sizes.where("size > 0").withColumn("_slice", F.shiftright("_key", 64 - SLICE_BITS))
    slice_totals = sizes.groupBy("_name", "_none", "_slice").agg(F.sum("size").alias("_in_slice"))
    before = F.sum("_in_slice").over(Window.partitionBy("_name", "_none").orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1))
    offsets = slice_totals.select("_name", "_none", "_slice", F.coalesce(before, F.lit(0)).alias("_before"))
    # Documents with equal keys are repeats of one document, and the range frame gives them one time.
    within = F.sum("size").over(Window.partitionBy("_name", "_none", "_slice").orderBy("_key").rangeBetween(Window.unboundedPreceding, Window.currentRow))
    copies = F.least(F.lit(max_repeats), F.ceil(F.col("target") / F.col("source_size")) + 1).cast("int")
    return (sizes.withColumn("_within", within)
            .join(offsets, ["_name", "_none", "_slice"])
            .join(targets.where("target > 0"), ["_name", "_none"])
            .withColumn("_copy", F.explode(F.sequence(F.lit(0), copies - 1)))
            .select("_name", "_none", "_key", "_copy", "size",
                    ((F.col("_copy") * F.col("source_size") + F.col("_before") + F.col("_within")) / F.col("target")).alias("_finish")))


def _end_time(copies: DataFrame, budget: int) -> float:
    """The last virtual time at which all copies finished so far fit the budget.

    Totals per tick bring at most a few thousand rows to Spark's driver; the
    tick in which the budget ends is then split once more.
    """
    start, width, left = 0.0, 1.0 / TICKS, budget
    for _ in range(2):
        tick = F.least(F.ceil((F.col("_finish") - start) / width), F.lit(2 * TICKS)).alias("tick")
        totals = copies.where(F.col("_finish") > start).groupBy(tick).agg(F.sum("size").alias("size")).orderBy("tick").collect()
        for tick, size in totals:
            if size > left:
                break
            left -= size
        else:
            return float("inf")
        start, width = start + (tick - 1) * width, width / TICKS
    return start


def plan_mix(docs: DataFrame, weights: Sequence[float] = (5, 2, 1), max_repeats: int = 3, seed: int = 0) -> Mix:
    """Decide how much of each source the mix takes, and which documents.

    ``docs`` needs ``doc_id``, ``text`` and ``source``.  A null text has no
    words and is never taken.  Equal inputs give equal mixes.
    """
    sizes = staged(docs.select("doc_id", *_source_key(docs), _shuffle_key(docs, seed),
                               F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size")), "mix-sizes")
    targets = staged(source_targets(sizes, weights, max_repeats), "mix-targets")
    copies = staged(_finish_times(sizes, targets, max_repeats), "mix-times")
    budget = sizes.agg(F.coalesce(F.sum("size"), F.lit(0))).first()[0]
    taken = copies.where(F.col("_finish") <= _end_time(copies, budget))
    # In a source, finish times follow the copy number and the shuffle key, so its last copy tells which were taken.
    last = taken.groupBy("_name", "_none").agg(F.max(F.struct("_copy", "_key")).alias("_last"))
    return Mix(sizes, staged(targets.join(last, ["_name", "_none"], "left"), "mix-sources"))


def _copies_taken() -> Column:
    last = F.col("_last")
    return F.coalesce(last["_copy"] + (F.col("_key") <= last["_key"]).cast("int"), F.lit(0))


def mix_account(mix: Mix) -> DataFrame:
    """Per document: its size, its source's size and target, and the words that the mix takes of it."""
    joined = join_dimension(mix.sizes, mix.sources, ["_name", "_none"])
    return joined.select("doc_id", "size", "source_size", "target", (F.col("size") * _copies_taken()).alias("taken"))


def mixed(docs: DataFrame, weights: Sequence[float] = (5, 2, 1), max_repeats: int = 3, seed: int = 0) -> DataFrame:
    """The mix itself: documents with all their columns, repeated as taken, in the order of the queue.

    The order follows each copy's expected finish time, so every stretch of the
    output holds the sources in about their target proportions.
    """
    sources = plan_mix(docs, weights, max_repeats, seed).sources
    keyed = docs.where(F.col("text").rlike(WORD)).select(F.struct("*").alias("_row"), *_source_key(docs), _shuffle_key(docs, seed))
    fraction = F.col("_key") / 2.0**64 + 0.5
    return (join_dimension(keyed, sources, ["_name", "_none"])
            .withColumn("_copy", F.explode(F.sequence(F.lit(1), F.nullif(_copies_taken(), F.lit(0)))))
            .orderBy((F.col("_copy") - 1 + fraction) * F.col("source_size") / F.col("target"), "_key")
            .select("_row.*"))
