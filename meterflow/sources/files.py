"""File-system helpers shared by the readers and the table writers."""

from __future__ import annotations

import threading
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession
from pyspark.sql.streaming import DataStreamReader


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath, hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, on any file system Spark can reach."""
    hpath, fs = _fs_path(spark, path)
    return fs.exists(hpath)


def partition_values(spark: SparkSession, table: str, column: str) -> list[str]:
    """The values of a partition column, from the names of the table's folders alone."""
    hpath, fs = _fs_path(spark, table)
    names = [status.getPath().getName() for status in fs.listStatus(hpath)] if fs.exists(hpath) else []
    return [name.partition("=")[2] for name in names if name.startswith(f"{column}=")]


def is_file(spark: SparkSession, path: str) -> bool:
    hpath, fs = _fs_path(spark, path)
    return fs.exists(hpath) and fs.getFileStatus(hpath).isFile()


def load_stream(spark: SparkSession, reader: DataStreamReader, path: str):
    """Start a file stream on a folder, or on one file through its folder.

    A streaming file source watches folders; a single file is watched as its
    folder restricted to that file name, so files landing beside it later are
    not mixed in.
    """
    if is_file(spark, path):
        folder, _, name = path.rstrip("/").rpartition("/")
        return reader.option("pathGlobFilter", name).load(folder)
    return reader.load(path)


class TableInUse(RuntimeError):
    """Another run is writing to the table."""


@contextmanager
def sole_writer(spark: SparkSession, table: str, patience: float = 300.0) -> Iterator[None]:
    """Hold ``table`` for one run; raises :class:`TableInUse` while another run holds it.

    A run keeps a marker file in ``<table>.active`` and renews it until it
    ends.  A marker not renewed for ``patience`` seconds belongs to a run that
    was stopped and no longer counts.  Of two runs that start at the same
    moment, at most one goes on.
    """
    own, fs = _fs_path(spark, f"{table.rstrip('/')}.active/{uuid.uuid4().hex}")
    ended = threading.Event()

    def renew() -> None:
        while not ended.wait(patience / 5):
            fs.create(own, True).close()

    fs.create(own, True).close()
    renewal = threading.Thread(target=renew, daemon=True)
    renewal.start()
    try:
        now = fs.getFileStatus(own).getModificationTime()
        for marker in fs.listStatus(own.getParent()):
            if marker.getPath().getName() != own.getName() and now - marker.getModificationTime() < patience * 1000:
                raise TableInUse(f"another run is writing to {table}")
        yield
    finally:
        ended.set()
        renewal.join()
        fs.delete(own, False)
