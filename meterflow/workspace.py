"""Where jobs keep checkpoints, staged runs and the tables they write.

Everything lives under the shared folder the cluster names in
``spark.checkpoint.dir`` so that any executor can read it after another is
lost.  Only a local-mode session (a test or a laptop) without that setting
gets a fresh temporary folder of its own.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

_CONF = "spark.checkpoint.dir"


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of this session, set up if local and unset.

    ``spark.checkpoint.dir`` is fixed when the session starts; a local session
    started without it gets a temporary folder through the context instead.
    """
    sc = spark.sparkContext
    root = spark.conf.get(_CONF, None) or sc.getConf().get(_CONF, None) or sc.getCheckpointDir()
    if not root:
        if not (sc.master or "").startswith("local"):
            raise RuntimeError(
                f"set {_CONF} to a folder every executor can reach; jobs keep their "
                "checkpoints and staged writes there"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="meterflow-"))
        root = sc.getCheckpointDir()
    return root.rstrip("/")


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A folder no other run uses, for one job's tables and checkpoints."""
    return f"{checkpoint_root(spark)}/meterflow/{name}-{uuid.uuid4().hex[:12]}"


def discard(spark: SparkSession, path: str) -> None:
    """Remove a folder this run made with :func:`new_run_dir` and no longer reads.

    Only staging folders a job created itself in the same call are passed
    here; tables, inputs and anything named by a caller are never removed.
    """
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(hpath):
        fs.delete(hpath, True)
