"""A quality classifier: gradient-boosted trees over document statistics.

Spark's histogram-based boosting fits the trees on a bounded sample.  They are
then laid out as flat arrays, which numpy walks for all documents of a batch
and all trees at once.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterflow.llm.staging import map_batches, staged
from meterflow.llm.training import SAMPLE, held_out, labelled_sample
from meterflow.llm.words import BLANKS, words_of
from meterflow.workspace import new_run_dir

_KINDS = {
    "lower": bytes(range(97, 123)),
    "upper": bytes(range(65, 91)),
    "digit": bytes(range(48, 58)),
    "stop": b".,;:?'\"()-",
    "mark": b"!#$%&*+/<=>@[\\]^_`{|}~",
    "line": b"\n",
}
STATISTICS = ["log_bytes", "log_words", "word_length", "distinct", "repeated", "pairs", *_KINDS]


def statistics(column: pa.Array) -> Iterator[np.ndarray]:
    """Piece by piece, a row of ``STATISTICS`` for each text; all are 0 for a text without words."""
    tables = []
    for kind in _KINDS.values():
        table = np.zeros(256, np.uint8)
        table[list(kind)] = 1
        tables.append(table)
    for words in words_of(column, BLANKS):
        h, splits = words.hashes, words.splits
        n = np.diff(splits)
        out = np.zeros((len(n), len(STATISTICS)))
        full = np.flatnonzero(n)
        if len(full):
            # A text runs from its first word to the next text's first word, blanks included.
            begin = words.starts[splits[full]]
            end = int(words.starts[-1]) + words.tail
            size = np.diff(np.append(begin, end)).astype(float)
            same = np.append(h[1:] == h[:-1], False)
            same[splits[1:][full] - 1] = False
            distinct = np.empty((len(full), 2))
            for i, (a, b) in enumerate(zip(splits[full].tolist(), splits[full + 1].tolist())):
                own = h[a:b]
                pairs = np.sort(own[1:] * np.uint64(3) + own[:-1])
                own = np.sort(own)
                distinct[i] = np.count_nonzero(own[1:] != own[:-1]) + 1, np.count_nonzero(pairs[1:] != pairs[:-1]) + 1
            out[full, 0], out[full, 1], out[full, 2] = np.log1p(size), np.log1p(n[full]), size / n[full]
            out[full, 3] = distinct[:, 0] / n[full]
            out[full, 4] = np.add.reduceat(same, splits[full], dtype=np.int64) / n[full]
            out[full, 5] = distinct[:, 1] / n[full]
            data = words.data[begin[0] : end]
            for k, table in enumerate(tables):
                out[full, 6 + k] = np.add.reduceat(table[data], begin - begin[0], dtype=np.int64) / size
        yield out


class Trees(NamedTuple):
    """All nodes of all trees; a leaf's children are the leaf itself."""

    roots: np.ndarray
    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    right: np.ndarray
    value: np.ndarray
    depth: int

    def probability(self, rows: np.ndarray) -> np.ndarray:
        """The chance of label 1 for each row of features."""
        node = np.tile(self.roots, (len(rows), 1))
        row = np.arange(len(rows))[:, None]
        for _ in range(self.depth):
            node = np.where(rows[row, self.feature[node]] <= self.threshold[node], self.left[node], self.right[node])
        return 1 / (1 + np.exp(-2 * self.value[node].sum(axis=1)))


def _constant(probability: float) -> Trees:
    """One leaf, for labels that are all alike or missing."""
    p = min(max(probability, 0.001), 0.999)
    zero = np.zeros(1, np.int64)
    return Trees(zero, zero, np.zeros(1), zero, zero, np.array([np.log(p / (1 - p)) / 2]), 0)


def _statistics_of(texts: DataFrame) -> DataFrame:
    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row = 0
            for out in statistics(batch["text"]):
                yield pa.RecordBatch.from_arrays([batch["label"][row : row + len(out)], pa.array(list(out), pa.list_(pa.float64()))], ["label", "features"])
                row += len(out)

    return map_batches(texts.select("label", "text"), measure, "label int, features array<double>")


def fit(docs: DataFrame, labels: DataFrame, label: str = "quality", fold: int = 0, folds: int = 5, sample: int = SAMPLE, trees: int = 20, depth: int = 4) -> Trees:
    """Learn from at most about ``sample`` labelled documents outside the held-out fold."""
    spark = docs.sparkSession
    rows = staged(_statistics_of(labelled_sample(docs, labels, label, fold, folds, sample)), "statistics")
    n, ones = rows.agg(F.count("*"), F.coalesce(F.sum("label"), F.lit(0))).first()
    if not 0 < ones < n:
        return _constant(ones / n if n else 0.5)
    training = rows.coalesce(4).select("label", array_to_vector("features").alias("features"))
    model = GBTClassifier(labelCol="label", maxIter=trees, maxDepth=depth, maxBins=64, stepSize=0.2, seed=1).fit(training)
    path = new_run_dir(spark, "trees")
    model.save(path)
    nodes = spark.read.parquet(f"{path}/data").select("treeID", "nodeData.*").orderBy("treeID", "id").toPandas()
    return _flat(nodes, model.treeWeights, depth)


def _flat(nodes, weights: list[float], depth: int) -> Trees:
    """Lay out the saved nodes, numbered within each tree, as arrays over all trees."""
    tree = nodes["treeID"].to_numpy()
    roots = np.searchsorted(tree, np.arange(len(weights)))
    own = np.arange(len(nodes))
    leaf = nodes["leftChild"].to_numpy() < 0
    left = np.where(leaf, own, nodes["leftChild"].to_numpy() + roots[tree])
    right = np.where(leaf, own, nodes["rightChild"].to_numpy() + roots[tree])
    feature = np.array([max(0, s["featureIndex"]) for s in nodes["split"]])
    threshold = np.array([0.0 if end else s["leftCategoriesOrThreshold"][0] for s, end in zip(nodes["split"], leaf)])
    return Trees(roots, feature, threshold, left, right, nodes["prediction"].to_numpy() * np.asarray(weights)[tree], depth)


def score_quality(docs: DataFrame, model: Trees, fold: int = 0, folds: int = 5, threshold: float = 0.3) -> DataFrame:
    """Per document: whether it was ``held_out``, its ``score`` and whether it is ``predicted`` good.

    Null and empty texts are scored like any others, as texts without words.
    Other columns are ignored.
    """

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row = 0
            for out in statistics(batch["text"]):
                yield pa.RecordBatch.from_arrays([batch["doc_id"][row : row + len(out)], pa.array(model.probability(out))], ["doc_id", "score"])
                row += len(out)

    kind = docs.schema["doc_id"].dataType.simpleString()
    scores = map_batches(docs.select("doc_id", "text"), score, f"doc_id {kind}, score double")
    return scores.select("doc_id", held_out(fold, folds).alias("held_out"), "score", (F.col("score") >= threshold).cast("int").alias("predicted"))


def good_documents(docs: DataFrame, model: Trees, threshold: float = 0.3) -> DataFrame:
    """The documents, with all their columns, that score ``threshold`` or more."""

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row = 0
            for out in statistics(batch["text"]):
                yield batch.slice(row, len(out)).filter(pa.array(model.probability(out) >= threshold))
                row += len(out)

    return map_batches(docs, keep, docs.schema)
