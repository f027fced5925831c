"""Physical plan checks: pushdown, pruning, shuffles, and no Python in plans."""

import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from meterflow import jobs
from meterflow.sources.readings import SchemaMismatch, read_readings


def plan(df) -> str:
    jvm = df.sparkSession.sparkContext._jvm
    return jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


@pytest.fixture(scope="module")
def folder(spark):
    spark.conf.set("spark.sql.maxMetadataStringLength", "10000")
    return data_dir("sf0.001")


def test_rollup_shuffles_once_per_aggregate_and_reads_only_needed_columns(spark, folder):
    text = plan(jobs.table_rollup(spark, folder))
    # One hash exchange under each of the two aggregates and none for the join
    # above them: small inputs broadcast the smaller side, large ones merge the
    # co-partitioned sides directly.
    assert text.count("hashpartitioning(") == 2
    assert "HashAggregate" in text and "SortAggregate" in text
    assert "SortMergeJoin" in text or "BroadcastHashJoin" in text
    assert "PushedFilters: [IsNotNull(TS), IsNotNull(sensor_id)]" in text
    schemas = [part.split("\n")[0] for part in text.split("ReadSchema:")[1:]]
    for schema in schemas:
        for unused in ("VLL", "VLN", "V12", "V23", "V31", "PF1", "PF"):
            assert f"{unused}:double" not in schema


def test_slices_push_time_and_sensor_filters_to_the_scan(spark, folder):
    text = plan(jobs.sensor_slice(spark, folder))
    pushed = text.split("PushedFilters:")[1].split("]")[0]
    assert "GreaterThanOrEqual(TS" in pushed and "LessThan(TS" in pushed and "In(sensor_id" in pushed


def test_sensor_rollup_filters_before_the_aggregate(spark, folder):
    text = plan(jobs.sensor_rollup(spark, folder))
    assert "EqualTo(sensor_id,power_central_incomer)" in text


@pytest.mark.parametrize("name", ["table_rollup", "decode_readings", "catalog_load", "site_load",
                                  "meter_resets", "payload_rejects", "unknown_sensor_readings"])
def test_no_python_in_plans(spark, folder, name):
    text = plan(getattr(jobs, name)(spark, folder))
    assert "Python" not in text and "ArrowEval" not in text


def test_catalog_join_is_broadcast_after_size_check(spark, folder):
    text = plan(jobs.decode_readings(spark, folder))
    assert "BroadcastHashJoin" in text or "BroadcastExchange" in text


def test_readings_scan_checks_layout_before_reading(spark, tmp_path):
    df = spark.createDataFrame([("a", 1.0)], "sensor_id string, TS_RECV double")
    df.write.parquet(str(tmp_path / "bad"))
    with pytest.raises(SchemaMismatch):
        read_readings(spark, str(tmp_path / "bad"))
    wrong = spark.read.parquet(f"{data_dir('sf0.001')}/readings.parquet").withColumn("W", F.lit("x"))
    wrong.write.parquet(str(tmp_path / "typed"))
    with pytest.raises(SchemaMismatch):
        read_readings(spark, str(tmp_path / "typed"))


def test_readings_columns_match_ignoring_case(spark, tmp_path):
    src = spark.read.parquet(f"{data_dir('sf0.001')}/readings.parquet")
    src.withColumnRenamed("TS", "ts_x").withColumnRenamed("ts_x", "ts").write.parquet(str(tmp_path / "lower"))
    out = read_readings(spark, str(tmp_path / "lower"))
    assert out.columns[3] == "TS" and out.count() == src.count()
