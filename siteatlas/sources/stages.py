"""Stored stages: reuse a completed result, compute and store it otherwise.

A long job stores each stage's output, and once all files of the stage are
written it notes beside them which inputs they were made from. A
restarted run reuses the stages made from the inputs as they are now and redoes
the rest, so it gives the same rows as an uninterrupted run on these inputs.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

SUCCESS = "_SUCCESS"
MADE_FROM = "_made_from"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    return hpath.getFileSystem(conf), hpath


def is_complete(spark: SparkSession, path: str) -> bool:
    """True when ``path`` holds a committed Spark output (its ``_SUCCESS`` marker)."""
    fs, hpath = _fs(spark, path)
    marker = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(hpath, SUCCESS)
    return bool(fs.exists(marker))


def is_folder(spark: SparkSession, path: str) -> bool:
    """True when ``path`` is a folder rather than a single file."""
    fs, hpath = _fs(spark, path)
    return bool(fs.getFileStatus(hpath).isDirectory())


def list_children(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly under ``path`` (empty when it does not exist)."""
    fs, hpath = _fs(spark, path)
    if not fs.exists(hpath):
        return []
    return sorted(st.getPath().getName() for st in fs.listStatus(hpath))


def mark(spark: SparkSession, path: str) -> None:
    """Make sure that the empty file ``path`` exists."""
    fs, hpath = _fs(spark, path)
    if not fs.exists(hpath):
        fs.create(hpath, True).close()


class StageStore:
    """Parquet outputs of one job run, one folder per named stage.

    ``store.stage("universe", lambda: build())`` returns the stored table if
    the stage completed earlier from the same ``inputs`` (a fingerprint), else
    computes it, writes it and reads the written copy back, which also cuts
    the lineage for later stages.
    """

    def __init__(self, spark: SparkSession, root: str, inputs: str = ""):
        self.spark = spark
        self.root = root
        self.inputs = inputs

    def path(self, name: str) -> str:
        return os.path.join(self.root, name)

    def done(self, name: str) -> bool:
        fs, marker = _fs(self.spark, os.path.join(self.root, MADE_FROM, name))
        if not fs.exists(marker):
            return False
        stream = fs.open(marker)
        try:
            return stream.readUTF() == self.inputs
        finally:
            stream.close()

    def _note(self, name: str, inputs: str) -> None:
        fs, marker = _fs(self.spark, os.path.join(self.root, MADE_FROM, name))
        stream = fs.create(marker, True)
        stream.writeUTF(inputs)
        stream.close()

    def _run(self, name: str, write: Callable[[str], None], whole: Callable[[str], bool]) -> str:
        path = self.path(name)
        if not (self.done(name) and whole(path)):
            self._note(name, "incomplete")
            write(path)
            self._note(name, self.inputs)
        return path

    def stage(self, name: str, compute: Callable[[], DataFrame]) -> DataFrame:
        committed = lambda path: is_complete(self.spark, path)
        return self.spark.read.parquet(
            self._run(name, lambda path: compute().write.mode("overwrite").parquet(path), committed))

    def export(self, name: str, write: Callable[[str], None]) -> str:
        """Run an export writer into the stage folder unless it completed before."""
        return self._run(name, write, lambda path: True)
