"""The corpus jobs and the pipeline over tables with nulls, repeated rows and clashing columns."""

import random

import pyarrow as pa
import pytest

import corpus_pipeline
from conftest import data_dir
from meterflow.llm import jobs, sharding

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, component_id string, size string, doc string"
PER_DOCUMENT = [jobs.shard_documents, jobs.near_duplicate_groups, jobs.mix_sources, jobs.document_tokens, jobs.benchmark_passages,
                jobs.document_quality, jobs.document_toxicity, jobs.document_languages, jobs.license_notices]


@pytest.mark.parametrize("job", PER_DOCUMENT, ids=lambda job: job.__name__)
def test_every_odd_row_gets_an_answer(spark, job):
    documents = spark.read.parquet(f"{data_dir('odd')}/documents.parquet")
    got = job(spark, data_dir("odd")).select("doc_id")
    assert got.exceptAll(documents.select("doc_id")).isEmpty() and documents.select("doc_id").exceptAll(got).isEmpty()


def _folder(spark, path, docs, items, labels):
    spark.createDataFrame(docs, SCHEMA).write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame(items, "item_id string, text string").write.parquet(f"{path}/benchmark.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    return str(path)


def test_pipeline_drops_what_each_stage_finds_and_keeps_the_rest(spark, tmp_path):
    """Made-up texts: shouted junk, near copies and benchmark passages among clean documents."""
    rng = random.Random(8)

    def prose(n):
        return " ".join(f"word{rng.randrange(3000)}" for _ in range(n))

    item = prose(30)
    texts = {i: prose(60) for i in range(300)}
    junk = {i: "BUY!! NOW!! " * 20 + prose(3) for i in range(300, 400)}
    copies = {400 + i: f"{texts[i]} addendum{i}" for i in range(20)}
    leaks = {500 + i: f"{prose(40)} {' '.join(item.split()[i:i + 12])} {prose(20)}" for i in range(15)}
    rows = [(i, t, None, "ab"[i % 2], None, "x", "y", "z") for i, t in (texts | junk | copies | leaks).items()]
    rows += [(600, None, None, None, None, None, None, None), (601, "", "en", "a", 0, None, None, None)]
    labels = [(i, int(i < 300), 0) for i in range(400)] + [(None, None, None)]
    folder = _folder(spark, tmp_path, rows, [("q", item), ("r", None), (None, "")], labels)
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    kept = {}
    for name, stage in corpus_pipeline.STAGES[:3]:
        docs = stage(spark, docs, folder)
        assert docs.columns == spark.read.parquet(f"{folder}/documents.parquet").columns
        kept[name] = {r.doc_id for r in docs.select("doc_id").collect()}
    assert texts.keys() | copies.keys() | leaks.keys() <= kept["quality"] and not junk.keys() & kept["quality"]
    assert kept["near_duplicates"] == kept["quality"] - copies.keys()
    assert kept["benchmark"] == kept["near_duplicates"] - leaks.keys()
    sharded = corpus_pipeline.run(spark, folder)
    assert sharded.where("shard is null or shard not between 0 and 511").isEmpty()
    assert {r.doc_id for r in sharded.collect()} <= texts.keys()


def test_pipeline_of_empty_tables_is_empty(spark, tmp_path):
    assert corpus_pipeline.run(spark, _folder(spark, tmp_path, [], [], [])).isEmpty()


@pytest.mark.parametrize("stage", [stage for _, stage in corpus_pipeline.STAGES[:3]], ids=lambda stage: stage.__name__)
def test_long_texts_reach_python_a_few_megabytes_at_a_time(spark, tmp_path, stage):
    def sizes(batches):
        for batch in batches:
            yield pa.RecordBatch.from_pydict({"size": [batch.nbytes]})

    folder = _folder(spark, tmp_path, [], [], [])
    spark.conf.unset("spark.sql.execution.arrow.maxBytesPerBatch")
    stage(spark, spark.read.parquet(f"{folder}/documents.parquet"), folder)
    texts = spark.range(0, 400, 1, 1).selectExpr("repeat('some words ', 10000) AS text")
    got = [r.size for r in texts.mapInArrow(sizes, "size long").collect()]
    assert sum(got) > 40_000_000 and max(got) < 5_000_000


def test_placing_on_shards_starts_no_python_workers(spark):
    placed = sharding.place(spark.range(100).withColumnRenamed("id", "doc_id"), shards=8)
    assert "ExistingRDD" not in placed._jdf.queryExecution().toString()  # rows that Python workers make
    assert placed.count() == 100
