"""Equi-joins that stay balanced when one key holds a large share of the rows.

Aggregations avoid skew by combining on the map side, but a join that emits
one row per pair cannot.  Here the keys holding more than ``hot_fraction`` of
the left side's rows are found first; there are at most ``1 / hot_fraction``
of them, so that table has a proven size bound and is broadcast.  Left rows
of hot keys are spread over ``salts`` buckets by a deterministic hash of the
row (a retried task puts each row in the same bucket), and right rows of hot
keys are copied once per bucket.  Cold keys join as usual, with bucket 0.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def hot_keys(df: DataFrame, key: Column, hot_fraction: float) -> DataFrame:
    """Keys above ``hot_fraction`` of the rows: at most ``1 / hot_fraction`` of them.

    Counts are combined on the map side, so the hot key itself never lands
    whole in one task.  The row total, a one-row table joined on a constant, is
    summed from them, so the rows are read once.
    """
    counts = df.groupBy(key.alias("_hot_key")).agg(F.count(F.lit(1)).alias("_n"))
    total = counts.agg(F.sum("_n").alias("_total")).withColumn("_one", F.lit(1))
    return (
        counts.withColumn("_one", F.lit(1))
        .join(F.broadcast(total), "_one")
        .where(F.col("_n") > F.col("_total") * F.lit(hot_fraction))
        .select("_hot_key")
    )


def salted_join(
    left: DataFrame,
    right: DataFrame,
    left_key: str,
    right_key: str,
    how: str = "inner",
    salts: int = 64,
    hot_fraction: float = 0.001,
) -> DataFrame:
    """``left.join(right, left[left_key] == right[right_key], how)`` with hot keys spread.

    ``how`` is ``inner`` or ``left``.  Null keys never match, as in a plain join.
    """
    if how not in ("inner", "left"):
        raise ValueError("salted_join supports inner and left joins")
    hot = F.broadcast(hot_keys(left.where(F.col(left_key).isNotNull()), F.col(left_key), hot_fraction))
    hot = hot.withColumn("_is_hot", F.lit(True))
    left_cols = left.columns
    tagged = left.join(hot, F.col(left_key) == F.col("_hot_key"), "left").drop("_hot_key")
    row_hash = F.xxhash64(*[F.col(c) for c in left_cols])
    tagged = tagged.withColumn(
        "_salt", F.when(F.col("_is_hot"), F.pmod(row_hash, F.lit(salts))).otherwise(F.lit(0))
    ).drop("_is_hot")
    copies = right.join(hot, F.col(right_key) == F.col("_hot_key"), "left").drop("_hot_key")
    copies = copies.withColumn(
        "_salt",
        F.explode(F.when(F.col("_is_hot"), F.sequence(F.lit(0), F.lit(salts - 1))).otherwise(F.array(F.lit(0)))),
    ).drop("_is_hot")
    copies = copies.withColumnRenamed("_salt", "_rsalt")
    cond = (tagged[left_key] == copies[right_key]) & (tagged["_salt"] == copies["_rsalt"])
    return tagged.join(copies, cond, how).drop("_salt", "_rsalt")
