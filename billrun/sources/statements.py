"""The statement folder: which statement files exist, and their bytes.

A statement folder is one flat folder of ``os_{customer id}.pdf`` files.  It is
read either as a live folder through Spark's ``binaryFile`` source or from a
table with the same columns (``path, modification_time, length, content``),
such as a compacted archive.  Deciding who gets mail only needs the file index
(name and size); bytes are joined last, for the rows that are sent.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from billrun import schemas
from billrun.operators.prefilter import may_match

STATEMENT_PREFIX = "os_"
STATEMENT_SUFFIX = ".pdf"


#: Reads ``path, modification_time, content`` of the files whose ``path`` a table names.
ContentReader = Callable[[DataFrame], DataFrame]


def read_statement_folder(spark: SparkSession, folder: str, pattern: str = "*") -> DataFrame:
    """A live folder as ``path, modification_time, length, content``.

    Selecting only ``path`` and ``length`` from the result keeps Spark from
    reading file contents.  A folder that does not exist reads as empty.
    """
    jvm_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    fs = jvm_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(jvm_path):
        return spark.createDataFrame([], schemas.STATEMENT_FILE)
    return _read_files(spark, folder, pattern)


def _read_files(spark: SparkSession, paths: str | list[str], pattern: str = "*") -> DataFrame:
    files = spark.read.format("binaryFile").option("pathGlobFilter", pattern).option("recursiveFileLookup", "false").load(paths)
    written = F.col("modificationTime").cast("timestamp_ntz").alias("modification_time")
    return files.select("path", written, "length", "content")


def contents_from(files: DataFrame, few: int = 0) -> ContentReader:
    """Contents from a listing: rows that nobody wants are dropped where they are read, before any join moves them.

    Spark brings a short list of wanted files to the contents, which then stay where they
    are.  Lists of up to ``few`` rows, which have to be counted first, are left to that.
    """

    def read(wanted: DataFrame) -> DataFrame:
        contents = files.select("path", "modification_time", "content")
        if few and wanted.limit(few + 1).count() <= few:
            return contents
        return contents.where(may_match(F.col("path"), wanted, "path"))

    return read


def contents_from_folder(spark: SparkSession, folder: str, few: int = 10_000) -> ContentReader:
    """Contents from a live folder, which has to open a file to read it.

    Up to ``few`` wanted files are opened by their paths, and no other; for more, the folder is read through.
    """

    def read(wanted: DataFrame) -> DataFrame:
        paths = [r.path for r in wanted.select("path").where("path is not null").distinct().limit(few + 1).collect()]
        if 0 < len(paths) <= few:
            return _read_files(spark, paths).select("path", "modification_time", "content")
        return contents_from(read_statement_folder(spark, folder))(wanted)

    return read


def file_name_of(path: Column) -> Column:
    """Last segment of a path (the file's own name)."""
    return F.substring_index(path, "/", -1)


def is_statement_name(name: Column) -> Column:
    """``os_`` + anything + ``.pdf``, compared case-sensitively."""
    return (
        name.startswith(STATEMENT_PREFIX)
        & name.endswith(STATEMENT_SUFFIX)
        & (F.char_length(name) >= len(STATEMENT_PREFIX) + len(STATEMENT_SUFFIX))
    )


def statement_index(files: DataFrame) -> DataFrame:
    """Usable statement files without their contents: ``file_name, path, length``.

    Zero-byte files are left out, so they count as missing.
    """
    named = files.select("path", "length").withColumn("file_name", file_name_of(F.col("path")))
    return named.where(is_statement_name(F.col("file_name")) & (F.col("length") > 0)).select(
        "file_name", "path", "length"
    )


def statement_content(files: DataFrame) -> DataFrame:
    """Usable statement files with their bytes: ``file_name, length, content``."""
    named = files.select("path", "length", "content").withColumn(
        "file_name", file_name_of(F.col("path"))
    )
    return named.where(is_statement_name(F.col("file_name")) & (F.col("length") > 0)).select(
        "file_name", "length", "content"
    )


def statement_picks(files: DataFrame) -> DataFrame:
    """One usable statement per file name: ``file_name, path, modification_time``.

    A flat folder holds each name once.  Should a listing hold a name under
    several paths, the most recently written file wins (then the greatest
    path).  Only names, sizes and times are read.
    """
    listed = files.select("path", "modification_time", "length").withColumn(
        "file_name", file_name_of(F.col("path"))
    )
    usable = listed.where(is_statement_name(F.col("file_name")) & (F.col("length") > 0))
    return usable.groupBy("file_name").agg(
        F.max(F.struct("modification_time", "path")).alias("pick")
    ).select("file_name", "pick.path", "pick.modification_time")


def attach_statements(rows: DataFrame, files: DataFrame, how: str = "inner", contents: ContentReader | None = None) -> DataFrame:
    """``rows`` (which carry ``file_name``) with their statement's ``content``.

    Rows are matched to the chosen file of their name on the content-free
    side first, so statement bytes are read for those files only and cross
    the cluster once, in the final join on path and write time.
    """
    located = rows.join(statement_picks(files), "file_name", how)
    return with_content(located, contents or contents_from(files), "path", "modification_time", how).drop("path", "modification_time")


def with_content(rows: DataFrame, contents: ContentReader, path: str, time: str, how: str = "inner") -> DataFrame:
    """``rows`` with the ``content`` of the file that their columns ``path`` and ``time`` name."""
    found = contents(rows.select(F.col(path).alias("path"))).select(
        F.col("path").alias("_path"), F.col("modification_time").alias("_time"), "content"
    )
    # a listing may lack write times: match them null-safely
    same_file = (rows[path] == found["_path"]) & rows[time].eqNullSafe(found["_time"])
    return rows.join(found, same_file, how).drop("_path", "_time")


def statement_by_name(files: DataFrame) -> DataFrame:
    """One usable statement per file name with its bytes: ``file_name, content``."""
    return attach_statements(statement_picks(files).select("file_name"), files)


def archive_listing(spark: SparkSession, archive_path: str, folder: str = "archive:") -> DataFrame:
    """A compacted statement archive read back as a folder listing.

    Columns are those of a listing (``path, modification_time, length,
    content``), with ``path`` = ``folder/file_name``, so runs and matching take
    the archive in place of the live folder.  The archive is sorted by file
    name, so filters on names prune its row groups.
    """
    archive = spark.read.parquet(archive_path)
    return archive.select(
        F.concat(F.lit(folder.rstrip("/") + "/"), F.col("file_name")).alias("path"),
        "modification_time", "length", "content",
    )


def rejection_reason(name: Column, length: Column) -> Column:
    """Why a file in the statement folder cannot be used, or null if it can."""
    lowered = F.lower(name)
    return (
        F.when(is_statement_name(name) & (length > 0), F.lit(None).cast("string"))
        .when(is_statement_name(name), F.lit("empty_file"))
        .when(is_statement_name(lowered), F.lit("wrong_case"))
        .otherwise(F.lit("not_a_statement_name"))
    )


def compact_statement_archive(files: DataFrame, table_path: str, rejects_path: str) -> None:
    """Write usable statements to a Parquet table keyed by file name.

    ``cu_key`` is the text between ``os_`` and ``.pdf``.  The table is range
    partitioned and sorted on ``file_name`` so later lookups by name prune row
    groups by their min/max statistics.  Files that cannot be used are written
    apart with their path and a reason.  Both paths must not exist yet.
    """
    reason = rejection_reason(file_name_of(F.col("path")), F.col("length"))
    tagged = files.withColumn("file_name", file_name_of(F.col("path"))).withColumn("reason", reason)
    usable = tagged.where(F.col("reason").isNull()).select(
        "file_name",
        F.expr(
            f"substring(file_name, {len(STATEMENT_PREFIX) + 1}, "
            f"char_length(file_name) - {len(STATEMENT_PREFIX) + len(STATEMENT_SUFFIX)})"
        ).alias("cu_key"),
        "length",
        "modification_time",
        "content",
    )
    usable.repartitionByRange("file_name").sortWithinPartitions("file_name").write.parquet(
        table_path
    )
    tagged.where(F.col("reason").isNotNull()).select(
        "path", "file_name", "length", "reason"
    ).write.parquet(rejects_path)
