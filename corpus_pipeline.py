"""From raw documents to a training set: filtered, deduplicated, decontaminated, mixed and sharded.

Each stage takes the documents that the stage before it kept, written as
Parquet and read again, so a lost executor or a restart costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterflow.llm import decontamination, near_dedup, quality, sharding, source_mix
from meterflow.llm.staging import staged
from meterflow.operators.joins import join_dimension

BATCH_BYTES = 4 << 20  # of texts that a Python worker is handed at a time


def _bound_batches(spark: SparkSession) -> None:
    """Bound the texts that Spark passes to Python at a time by their size, as 10,000 long ones fill an executor's memory."""
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", BATCH_BYTES)


def _without(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    """The documents whose ids are not in ``dropped``; those without an id stay."""
    return join_dimension(docs, staged(dropped.select("doc_id").distinct(), "dropped"), "doc_id", "left_anti")


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that the quality classifier, learned from ``labels``, rejects."""
    _bound_batches(spark)
    return quality.good_documents(docs, quality.fit(docs, spark.read.parquet(f"{folder}/labels.parquet"), "quality"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the least id of each group of near duplicates: 80% of the five-word shingles shared."""
    _bound_batches(spark)
    return _without(docs, near_dedup.near_duplicates(docs, width=5, percent=80).where(~F.col("kept") & F.col("doc_id").isNotNull()))


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold ten consecutive words of a ``benchmark`` item."""
    _bound_batches(spark)
    return _without(docs, decontamination.find_passages(docs, spark.read.parquet(f"{folder}/benchmark.parquet"), width=10).where("n_hit > 0"))


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Mix the sources by weight; documents of sources with a high target repeat, up to three times."""
    return source_mix.mixed(docs, weights=(5, 2, 1), max_repeats=3)


def assign_shards(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Add the number of the training shard that each document belongs to."""
    return sharding.place(docs, shards=512)


STAGES = [
    ("quality", keep_good),
    ("near_duplicates", drop_near_duplicates),
    ("benchmark", drop_contaminated),
    ("mix", mix_sources),
    ("shards", assign_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of a folder."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, sf_dir), name)
    return docs
