"""Mix the sources of a corpus to target weights by whole documents.

Each source gets a budget of words.  Whole repeats of the source fill it as far as
they go; what is left is a subset-sum problem over the source's documents.  Documents
of the same length are interchangeable for it, so it is solved on counts by exact
length: an even share of every length first, then bounded knapsack by dynamic
programming for the last part.  Seeded hashes choose which documents fill the counts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from billrun.llm.common import read, settle, utf8
from billrun.operators.ordering import with_position

#: Words of a budget that dynamic programming fits; an even share fills the rest before.
FIT_WORDS = 1 << 16


def fit_counts(sizes: np.ndarray, counts: np.ndarray, budget: int, window: int = FIT_WORDS) -> np.ndarray:
    """How many items of each size to take so that their sum comes near ``budget``.

    Takes at most ``counts`` of each of the distinct positive ``sizes``.  The sum is
    the closest that can be reached from an even share of all sizes.
    """
    total = int(sizes @ counts)
    if budget >= total:
        return counts.copy()
    # Python's integers: counts times budget outgrow 64 bits on a large corpus.
    take = np.array([int(count) * budget // max(total, 1) for count in counts], np.int64)
    left = budget - int(take @ sizes)
    order = np.argsort(-sizes)
    for i in order:
        if left > window:
            more = min(int(counts[i] - take[i]), (left - window) // int(sizes[i]))
            take[i] += more
            left -= more * int(sizes[i])
    # Sums up to twice what is left: anything beyond is further off than taking nothing.
    reached, via = np.zeros(2 * left + 1, bool), np.zeros(2 * left + 1, np.int32)
    reached[0], parts = True, []
    for i in order[::-1]:
        free, lot = int(counts[i] - take[i]), 1
        while free and not reached[left]:
            lot = min(lot, free)
            step = lot * int(sizes[i])
            if step > 2 * left:
                break
            new = np.flatnonzero(reached[: len(reached) - step] & ~reached[step:]) + step
            reached[new], via[new] = True, len(parts)
            parts.append((i, lot))
            free, lot = free - lot, 2 * lot
    sums = np.flatnonzero(reached)
    at = int(sums[np.argmin(np.abs(sums - left))])
    while at:
        i, lot = parts[via[at]]
        take[i] += lot
        at -= lot * int(sizes[i])
    return take


def word_counts(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``source`` and ``size``, the words of every text; null has none."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            # Bytes split at ASCII white space only.
            sizes = pa.array([len(text.as_py().split()) for text in batch.column(2)], pa.int64())
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], sizes], ["doc_id", "source", "size"])

    given = docs.select("doc_id", "source", utf8())
    return given.mapInArrow(run, StructType([*given.schema.fields[:2], StructField("size", LongType())]))


def source_targets(totals: DataFrame, weights: tuple[float, ...], most: float) -> DataFrame:
    """Share the words of all sources by weight, each at most ``most`` times its own.

    ``totals`` has ``source`` and ``source_size``.  Weights go round by the sources'
    code point order, null last.  Adds ``target``.  What a full source leaves is
    shared again by weight among the others.
    """
    placed = settle(with_position(totals, [F.col("source").asc_nulls_last()], "pos"), "sources")
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.pmod(F.col("pos") - 1, F.lit(len(weights))) + 1).cast("int"))
    placed = placed.withColumn("weight", weight.cast("double"))
    rate, full, cap = 0.0, -1, F.col("source_size") * float(most)
    while True:
        over = F.col("weight") * rate >= cap
        row = placed.agg(
            F.sum("source_size"), F.sum(F.when(over, cap)), F.sum(F.when(~over, F.col("weight"))), F.count(F.when(over, 1))
        ).first()
        if row[2] is None or row[3] == full:
            return placed.select("source", "source_size", F.when(over, cap).otherwise(F.col("weight") * rate).alias("target"))
        rate, full = ((row[0] or 0) - (row[1] or 0)) / row[2], row[3]


def mix(
    docs: DataFrame, weights: tuple[float, ...] = (5, 2, 1), most: int = 3, seed: int = 17, window: int = FIT_WORDS
) -> DataFrame:
    """How often each document enters a mix of all sources by weight.

    ``docs`` needs ``doc_id``, ``source`` and ``text``; other columns are ignored.
    Returns, per row: ``doc_id``, ``source``, ``size`` (words; null text has none),
    ``source_size``, ``target`` and ``times``, 0 to ``most``.  Null is a source of its
    own.  Rows that repeat a doc_id count as documents.  A document without words is
    repeated as often as its whole source.  The same rows, seed and weights give the
    same mix however they are stored.
    """
    sized = settle(word_counts(docs).withColumn("pick", F.xxhash64("doc_id", F.lit(seed))), "sizes")
    # Documents of one source and length are dealt into slots, so that a common length is no single group.
    slot = F.shiftrightunsigned("pick", 54).cast("int")
    slots = settle(sized.groupBy("source", "size", slot.alias("slot")).agg(F.count("*").alias("n")), "sizes-by-slot")
    lengths = slots.groupBy("source", "size").agg(F.sum("n").alias("n"))
    totals = lengths.groupBy("source").agg(F.sum(F.col("size") * F.col("n")).alias("source_size"))
    targets = settle(source_targets(totals, weights, most), "targets")

    def fit(rows: pd.DataFrame) -> pd.DataFrame:
        own, target = int(rows["source_size"].iloc[0]), float(rows["target"].iloc[0])
        whole = min(int(target // own), most) if own else 1
        rows = rows[rows["size"] > 0]
        budget = round(target - whole * own) if whole < most else 0
        taken = fit_counts(rows["size"].to_numpy(), rows["n"].to_numpy(), budget, window)
        return pd.DataFrame({"source": rows["source"], "size": rows["size"], "take": taken})

    taken = (
        lengths.join(targets, lengths.source.eqNullSafe(targets.source)).select(lengths.source, "size", "n", "source_size", "target")
        .groupBy("source").applyInPandas(fit, "source string, size long, take long")
    )
    before = F.coalesce(F.sum("n").over(Window.partitionBy("source", "size").orderBy("slot").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    filled = (
        slots.withColumn("before", before).alias("s")
        .join(taken.alias("t"), F.expr("s.source <=> t.source and s.size = t.size"))
        .selectExpr("s.source", "s.size", "s.slot", "greatest(0, least(s.n, t.take - s.before)) as take").where("take > 0")
    )
    ranked = sized.withColumn("slot", slot).withColumn(
        "rank", F.row_number().over(Window.partitionBy("source", "size", "slot").orderBy("pick", "doc_id"))
    )
    whole = F.expr(f"if(g.source_size = 0, 1, least({int(most)}, cast(floor(g.target / g.source_size) as int)))")
    return (
        ranked.alias("d")
        .join(filled.alias("f"), F.expr("d.source <=> f.source and d.size = f.size and d.slot = f.slot"), "left")
        .join(targets.alias("g"), F.expr("d.source <=> g.source"))
        .select("d.doc_id", "d.source", "d.size", "g.source_size", "g.target",
                (whole + F.expr("if(d.rank <= coalesce(f.take, 0), 1, 0)")).alias("times"))
    )


def mix_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Words that a mix of all documents takes from each: weights 5, 2, 1, at most 3 repeats."""
    return mix(read(spark, folder, "documents")).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("times")).alias("taken")
    )
