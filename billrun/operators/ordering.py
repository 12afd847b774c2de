"""Positions in a global order, computed without one-task windows.

A ``row_number()`` over an unpartitioned window moves every row into a single
task.  Here rows are range-partitioned on the sort key and sorted within each
partition; each partition's row count gives its starting offset (a table with
one row per partition, so broadcasting it is bounded by the partition count),
and a row's position is its partition's offset plus its place inside the
partition.  The sorted data is checkpointed so both passes see the same rows
in the same partitions: recomputed separately, a shuffled input can arrive in
another order, the range partitioner can sample other boundaries, and the
counts would no longer match the rows they place.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from billrun.session import ensure_checkpoint_dir


def with_position(
    df: DataFrame, order_cols: list[Column], pos_col: str = "pos", partitions: int | None = None
) -> DataFrame:
    """Add a 1-based position in ascending ``order_cols`` order; ties take consecutive places."""
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ordered = df.repartitionByRange(n, *order_cols).sortWithinPartitions(*order_cols)
    tagged = ordered.withColumn("_part", F.spark_partition_id()).withColumn(
        "_row", F.monotonically_increasing_id()
    )
    tagged = tagged.checkpoint(eager=True)
    counts = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"), F.min("_row").alias("_first"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(
        "_part", "_first", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before")
    )
    placed = tagged.join(F.broadcast(offsets), "_part")
    return placed.withColumn(
        pos_col, (F.col("_before") + F.col("_row") - F.col("_first") + 1).cast("bigint")
    ).drop("_part", "_row", "_first", "_before")
