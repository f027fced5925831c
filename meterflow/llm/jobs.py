"""Corpus jobs over a folder of Parquet tables, each of the form ``job(spark, folder)``.

The folder holds ``documents.parquet`` and, for some jobs, ``benchmark``,
``labels`` and ``embeddings``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterflow.llm import decontamination, language_id, license_scan, near_dedup, quality, sharding, source_mix, substring_dedup, token_counts, topk_search, toxicity


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def shard_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the training shard, of 512, that it belongs to."""
    return sharding.place(_table(spark, folder, "documents"), shards=512)


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its group of near duplicates, by word pairs at a similarity of 0.8."""
    return near_dedup.near_duplicates(_table(spark, folder, "documents"), width=2, percent=80)


def mix_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the words that a mix of the sources, weighted 5, 2, 1 in turn, takes of it."""
    return source_mix.mix_account(source_mix.plan_mix(_table(spark, folder, "documents"), weights=(5, 2, 1), max_repeats=3))


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's size in bytes and tokens of the vocabulary in ``TOKENIZER_DIR``."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return token_counts.count_tokens(_table(spark, folder, "documents"), model, limit=4096)


def benchmark_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's words that stand in ten-word windows of the benchmark, and a digest of the items found."""
    found = decontamination.find_passages(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"), width=10)
    ids = F.array_sort(F.transform("items", lambda i: i.cast("string")))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join(ids, ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"), "close_items")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's quality score, learned from the labels outside the held-out fifth."""
    docs = _table(spark, folder, "documents")
    return quality.score_quality(docs, quality.fit(docs, _table(spark, folder, "labels"), "quality"))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's toxicity score, learned from the labels outside the held-out fifth."""
    docs = _table(spark, folder, "documents")
    return toxicity.score_toxicity(docs, toxicity.fit(docs, _table(spark, folder, "labels"), "toxic"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's main language, learned from the documents outside the held-out quarter."""
    docs = _table(spark, folder, "documents")
    found = language_id.identify(docs, language_id.learn_languages(docs))
    return found.withColumn("languages", F.array_join("languages", ","))


def license_notices(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's license phrases and notices: how many, where, which licenses, and the closest match."""
    found = license_scan.scan_licenses(_table(spark, folder, "documents"))
    words, base = F.transform("places", lambda p: p["word"]), F.array_distinct(F.transform("places", lambda p: p["label"]))
    closest = F.array_max(F.transform("notices", lambda n: 1 - n["errors"] / n["size"]))
    return found.select(
        "doc_id", "n_words", F.size("places").cast("long").alias("n_base"),
        F.array_min(words).alias("first_word"), F.array_max(words).alias("last_word"),
        F.array_join(F.array_sort(base), ",").alias("base_labels"),
        F.array_join(F.array_sort(F.array_union(base, F.transform("notices", lambda n: n["label"]))), ",").alias("labels"),
        F.when(F.size("places") > 0, 1.0).otherwise(F.coalesce(closest, F.lit(0.0))).alias("score"), "notices")


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest other vectors, by inner product, of every hundredth vector."""
    return topk_search.top_k(_table(spark, folder, "embeddings"), F.col("vec_id") % 100 == 0, k=10, scale=1024)


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's words that lie in a passage of 35 words or more found elsewhere, and a digest of the rest."""
    found = substring_dedup.remove_repeats(_table(spark, folder, "documents"), width=35)
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["begin"])
    return found.select("doc_id", "n_words", removed.alias("n_removed"), F.sha2("kept_text", 256).alias("kept_sha256"), "spans")
