"""Session helpers: where jobs keep the tables they write.

Jobs that write (outbox, outcomes, delivery-log appends, compacted archives)
put their tables under the shared folder the cluster names in
``spark.checkpoint.dir``; the same folder backs ``DataFrame.checkpoint``.
"""

from __future__ import annotations

import contextlib
import uuid

from pyspark.sql import SparkSession


def shared_folder(spark: SparkSession) -> str:
    """The cluster's shared folder, from ``spark.checkpoint.dir``.

    Falls back to a checkpoint folder set at runtime with
    ``SparkContext.setCheckpointDir``.  Raises when neither is set, because a
    machine-local folder would not be visible to every executor.
    """
    sc = spark.sparkContext
    folder = sc.getConf().get("spark.checkpoint.dir", None)
    if not folder:
        folder = sc.getCheckpointDir()
    if not folder:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
        )
    return folder.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make ``DataFrame.checkpoint`` usable with the shared folder."""
    sc = spark.sparkContext
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(shared_folder(spark) + "/rdd")


def new_work_folder(spark: SparkSession, label: str) -> str:
    """A fresh folder under the shared folder for one job's written tables."""
    return f"{shared_folder(spark)}/billrun/{label}-{uuid.uuid4().hex[:12]}"


def qualified_path(spark: SparkSession, path: str) -> str:
    """The path with the scheme and authority that Spark's file systems give it."""
    p, fs = _hadoop(spark, path)
    return fs.makeQualified(p).toString()


def store_filesystem(path: str):
    """The Arrow filesystem and the path there of a qualified path (local, S3, HDFS, ...), for files that tasks write."""
    from pyarrow import fs

    if path.startswith("file:"):
        return fs.LocalFileSystem(), "/" + path[len("file:"):].lstrip("/")
    if "://" not in path:
        return fs.LocalFileSystem(), path
    # Hadoop and Arrow name the same store differently.
    return fs.FileSystem.from_uri("s3" + path[len("s3a"):] if path.startswith("s3a://") else path)


def _hadoop(spark: SparkSession, path: str):
    """A path and its file system, as Spark has them."""
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """The paths that match a Hadoop glob pattern."""
    p, fs = _hadoop(spark, pattern)
    return [found.getPath().toString() for found in fs.globStatus(p) or []]


def glob_exists(spark: SparkSession, pattern: str) -> bool:
    """Whether any path matches a Hadoop glob pattern."""
    return bool(glob_paths(spark, pattern))


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty file, with the folders above it."""
    p, fs = _hadoop(spark, path)
    fs.create(p, True).close()


@contextlib.contextmanager
def conf_set(spark: SparkSession, key: str, value: str):
    """Hold a session setting at a value for a while."""
    old = spark.conf.get(key, None)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        if old is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, old)


def check_no_speculation(spark: SparkSession) -> None:
    """Sending is a side effect: a speculative copy of a task would send twice."""
    value = spark.sparkContext.getConf().get("spark.speculation", "false")
    if value.strip().lower() == "true":
        raise RuntimeError("spark.speculation must be off for jobs that send messages")
