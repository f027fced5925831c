"""Bounded samples of labelled documents to fit classifiers on."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SAMPLE = 20_000  # labelled documents, at most about so many, that a classifier is fitted on


def held_out(fold: int, folds: int) -> Column:
    """Whether a document belongs to the fold that no model learns from."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % folds == fold, F.lit(False))


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, fold: int, folds: int, size: int = SAMPLE) -> DataFrame:
    """``doc_id``, ``text`` and ``label`` of labelled documents outside the held-out fold.

    Beyond ``size`` labels, a document's hash decides whether it is taken, so
    reruns agree.  The sample's size is bounded, so its labels are broadcast.
    """
    usable = labels.select("doc_id", F.col(label).cast("int").alias("label")).where(F.col("label").isin(0, 1) & ~held_out(fold, folds))
    share = min(1.0, size / max(1, usable.count()))
    chosen = usable.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(share * 1_000_000))
    return docs.select("doc_id", "text").join(F.broadcast(chosen.dropDuplicates(["doc_id"])), "doc_id")
