"""Where jobs keep checkpoints, stage outputs and exports.

On a cluster every executor must see the same folder, so the library reads it
from the session's ``spark.checkpoint.dir`` and never invents a machine-local
one there. Only a local-mode session without that setting (a laptop or a test)
gets a fresh temporary folder.
"""

from __future__ import annotations

import hashlib
import os
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"

# Session settings the jobs are designed for:
# * adaptive execution re-plans joins and partition counts from real sizes and
#   splits skewed shuffle partitions;
# * salts for hot keys and global numbering depend on the order rows reach a
#   task; the order-independent shuffle checksum notices when a retried map
#   task (after a lost executor) produced a different row set, and the full
#   retry then reruns every consumer task instead of mixing old and new output.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.shuffle.orderIndependentChecksum.enabled": "true",
    "spark.sql.shuffle.orderIndependentChecksum.enableFullRetryOnMismatch": "true",
}


def with_recommended_conf(builder: SparkSession.Builder) -> SparkSession.Builder:
    """Add ``RECOMMENDED_CONF`` to a session builder.

    Call it before your own ``.config(...)`` calls: a later setting of the
    same key replaces the recommended one.
    """
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    return builder


def _is_local(spark: SparkSession) -> bool:
    master = spark.sparkContext.master or ""
    return master.startswith("local")


def shared_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    If the setting is missing and the session runs in local mode, a new
    temporary folder is created and recorded in the session; on a cluster a
    missing setting is an error, because a machine-local folder would not be
    visible to other executors.
    """
    value = spark.conf.get(CHECKPOINT_CONF, None)
    if not value:
        value = spark.sparkContext.getConf().get(CHECKPOINT_CONF, None)
    if not value:
        if not _is_local(spark):
            raise RuntimeError(
                f"{CHECKPOINT_CONF} is not set; point it at a folder that every executor can reach"
            )
        value = tempfile.mkdtemp(prefix="siteatlas-")
        spark.conf.set(CHECKPOINT_CONF, value)
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(value)
    return value


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make ``DataFrame.checkpoint`` usable in this session."""
    shared_dir(spark)


def fingerprint(*parts: object) -> str:
    """A short stable name for a set of inputs and parameters."""
    text = "\x1f".join(str(p) for p in parts)
    return hashlib.sha1(text.encode("utf-8")).hexdigest()[:16]


def input_files(spark: SparkSession, *paths: str) -> set[str]:
    """A fingerprint of each file under ``paths``: its name, size and time of change."""
    jvm, found = spark.sparkContext._jvm, set()
    for path in paths:
        root = jvm.org.apache.hadoop.fs.Path(path)
        fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        if fs.exists(root):
            files = fs.listFiles(root, True)
            while files.hasNext():
                f = files.next()
                found.add(fingerprint(f.getPath().toString(), f.getLen(), f.getModificationTime()))
    return found


def largest_file(spark: SparkSession, path: str) -> int:
    """Bytes of the largest file under ``path``."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    files, largest = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()).listFiles(hadoop_path, True), 0
    while files.hasNext():
        largest = max(largest, files.next().getLen())
    return largest


def input_state(spark: SparkSession, *paths: str) -> str:
    """One fingerprint of all files under ``paths``."""
    return fingerprint(*sorted(input_files(spark, *paths)))


def work_dir(spark: SparkSession, job: str, *inputs: object) -> str:
    """A folder for one job's stored stages, keyed by its inputs.

    Rerunning the same job on the same inputs finds the same folder, which is
    what lets a restarted run reuse completed stages.
    """
    base = shared_dir(spark)
    return os.path.join(base, "siteatlas", job, fingerprint(job, *inputs))


def scratch_table(spark: SparkSession, purpose: str) -> str:
    """A new, unused path in the shared folder for an intermediate table.

    Used to cut lineage where a result must be computed exactly once and
    read several times (the same role as a reliable checkpoint).
    """
    base = shared_dir(spark)
    return os.path.join(base, "siteatlas", "scratch", f"{purpose}-{uuid.uuid4().hex}")


@contextmanager
def small_arrow_batches(spark: SparkSession, most_rows: int = 1000) -> Iterator[None]:
    """Hand Python tasks at most ``most_rows`` rows at a time: whole texts are long, and both sides hold a batch in full."""
    key = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(key)
    if not 0 < int(before) <= most_rows:
        spark.conf.set(key, most_rows)
    try:
        yield
    finally:
        spark.conf.set(key, before)


def stored_once(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` to the shared folder and read it back.

    Cuts the lineage: later steps, and tasks rerun after a lost executor, read
    the same stored rows. The table is removed when the application ends.
    """
    spark = df.sparkSession
    path = scratch_table(spark, purpose)
    with small_arrow_batches(spark):
        df.write.parquet(path)
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()).deleteOnExit(hadoop_path)
    return spark.read.schema(df.schema).parquet(path)
