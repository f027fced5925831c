"""The command line runs a job by name and writes its result."""

import os
import subprocess
import sys

import pytest

from conftest import data_dir


def test_cli_writes_a_job_result(spark, tmp_path):
    root = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    out = str(tmp_path / "rollup")
    env = dict(os.environ, PYTHONPATH=root)
    done = subprocess.run([sys.executable, "-m", "meterflow", "table_rollup", data_dir("sf0.001"), out],
                          env=env, capture_output=True, text=True, timeout=600)
    assert done.returncode == 0, done.stderr[-2000:]
    assert spark.read.parquet(out).count() == spark.read.parquet(out).select("sensor_id", "ts").distinct().count() > 0


def test_cli_rejects_unknown_jobs():
    from meterflow.__main__ import find_job

    with pytest.raises(SystemExit):
        find_job("no_such_job")
    assert find_job("civil_to_epoch").__name__ == "civil_to_epoch_job"
