"""Billing tables read as file streams."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from billrun import schemas
from billrun.sources.tables import table_path


def _is_dir(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(p) and fs.getFileStatus(p).isDirectory()


def _reader(spark: SparkSession, schema, files_per_batch: int | None, bytes_per_batch: int | None):
    """A stream reader whose batches take so many files or bytes, or all that has arrived.

    Every batch has a cost of its own, so small files are better taken by their bytes.
    """
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        return reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.option("maxBytesPerTrigger", bytes_per_batch) if bytes_per_batch else reader


def stream_table(spark: SparkSession, folder: str, name: str, files_per_batch: int | None = None,
                 schema=None, bytes_per_batch: int | None = None) -> DataFrame:
    """A table as a stream of its files; new files are picked up as they land.

    A table stored as one file is watched through its folder with a file-name
    filter, since a file stream watches folders.
    """
    path = table_path(folder, name)
    reader = _reader(spark, schema or schemas.SOURCES[name], files_per_batch, bytes_per_batch)
    if _is_dir(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(folder.rstrip("/"))


def stream_folder(spark: SparkSession, path: str, schema, files_per_batch: int | None = None,
                  bytes_per_batch: int | None = None) -> DataFrame:
    """A folder of Parquet files as a stream with a declared schema."""
    return _reader(spark, schema, files_per_batch, bytes_per_batch).parquet(path)


def committed(spark: SparkSession, path: str) -> bool:
    """Whether a write to ``path`` completed (its ``_SUCCESS`` marker exists)."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path.rstrip("/") + "/_SUCCESS")
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)
