"""Near-duplicate documents by SimHash fingerprints that differ in few bits.

Every fingerprint is mapped to a point: its 64 bits are cut into 16 segments and
each segment counts its set bits.  Changing one bit moves one coordinate by one,
so the Manhattan distance of two points is never more than the number of
differing bits.  Points at most two apart share a grid cell that is at most one
step from both, so each fingerprint enters its own cell and those one step away,
and only members of a cell are compared bit by bit.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from billrun.llm.common import read, settle, utf8
from billrun.llm.components import components

#: Fingerprints that differ in this many bits or fewer link; cells one step away hold no more.
BITS = 2
SEGMENTS = 16
#: Members of a cell that are compared pair by pair; larger cells go through `_flip_links`.
CELL_MEMBERS = 1024
HASH_SEED = 42


def fingerprint(text: bytes, shingle: int = 3) -> int:
    """SimHash of UTF-8 text as a signed 64-bit number; 0 without words.

    A-Z count as lower case.  A bit is set if more than half of the shingles'
    hashes set it.  A text shorter than a shingle is one shingle.
    """
    words = text.lower().split()
    if not words:
        return 0
    if len(words) <= shingle:
        shingles, n = iter([b" ".join(words)]), 1
    else:
        shingles, n = map(b" ".join, zip(*(words[i:] for i in range(shingle)))), len(words) - shingle + 1
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), np.uint64, n)
    ones = np.zeros(64, np.int64)
    for i in range(0, n, 65536):
        bits = np.unpackbits(hashes[i : i + 65536].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += np.add.reduce(bits, axis=0, dtype=np.int64)
    return int(np.packbits(ones * 2 > n, bitorder="little").view(np.int64)[0])


def fingerprints(docs: DataFrame, shingle: int = 3) -> DataFrame:
    """``doc_id`` and ``fp`` (long) of every document; a null text counts as empty."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [fingerprint(text, shingle) for text in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.int64())], ["doc_id", "fp"])

    return docs.select(F.col("doc_id").cast("long"), utf8()).mapInArrow(run, "doc_id long, fp long")


def _cells(fps: DataFrame) -> DataFrame:
    """Each fingerprint with its own grid cell and all cells one step away."""
    # Four-bit fields that hold the number of set bits of each four-bit segment, 4 at most.
    ones = " + ".join(f"(shiftrightunsigned(fp, {i}) & {0x1111111111111111}L)" for i in range(4))
    spot = fps.select("fp", F.expr(ones).alias("spot"))
    near = ["spot"]
    for shift in range(0, 64, 64 // SEGMENTS):
        count = f"(shiftrightunsigned(spot, {shift}) & 15L)"
        near.append(f"if({count} < 4, spot + {1 << shift}L, null)")
        near.append(f"if({count} > 0, spot - {1 << shift}L, null)")
    return spot.select("fp", F.explode(F.array(*map(F.expr, near))).alias("cell")).where("cell is not null")


def _tree(a: np.ndarray, b: np.ndarray, n: int) -> np.ndarray:
    """The smallest index each of ``n`` items reaches over the links a-b."""
    low = np.arange(n)
    while len(a):
        least = np.minimum(low[a], low[b])
        if (low[a] == low[b]).all():
            break
        np.minimum.at(low, low[a], least)
        np.minimum.at(low, low[b], least)
        low = low[low]
    while (low != low[low]).any():
        low = low[low]
    return low


def _cell_links(most: int):
    """Link the members of each cell that differ in at most BITS bits.

    Reads (cell, fp) sorted by both.  Gives (fp, other) links that connect what is
    linked within a cell, without listing every pair.  Members of a cell with more
    than ``most`` of them are given with a null ``other`` instead.
    """

    def links(cell: np.ndarray, fp: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        a, b = [], []
        at = np.flatnonzero(cell[1:] == cell[:-1])
        step = 1
        while len(at):
            close = np.bitwise_count((fp[at] ^ fp[at + step]).view(np.uint64)) <= BITS
            a.append(at[close])
            b.append(at[close] + step)
            step += 1
            at = at[at + step < len(cell)]
            at = at[cell[at] == cell[at + step]]
        if not a:
            return fp[:0], fp[:0]
        low = _tree(np.concatenate(a), np.concatenate(b), len(fp))
        moved = np.flatnonzero(low != np.arange(len(fp)))
        return fp[moved], fp[low[moved]]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def out(fp, other=None):
            other = pa.nulls(len(fp), pa.int64()) if other is None else pa.array(other)
            return pa.RecordBatch.from_arrays([pa.array(fp), other], ["fp", "other"])

        cell, fp, full = np.empty(0, np.int64), np.empty(0, np.int64), None
        for batch in batches:
            cell = np.concatenate([cell, batch.column(0).to_numpy()])
            fp = np.concatenate([fp, batch.column(1).to_numpy()])
            if full is not None:  # the cell that overflowed goes on
                n = np.searchsorted(cell, full, side="right")
                yield out(fp[:n])
                cell, fp = cell[n:], fp[n:]
                if not len(cell):
                    continue
                full = None
            # The last cell may go on in the next batch.
            start = np.searchsorted(cell, cell[-1]) if len(cell) else 0
            done, done_fp, cell, fp = cell[:start], fp[:start], cell[start:], fp[start:]
            _, first, size = np.unique(done, return_index=True, return_counts=True)
            large = np.repeat(size > most, size)
            if large.any():
                yield out(done_fp[large])
            yield out(*links(done[~large], done_fp[~large]))
            if len(cell) > most:
                yield out(fp)
                full, cell, fp = cell[-1], cell[:0], fp[:0]
        if len(cell):
            yield out(*links(cell, fp))

    return run


def _flip_links(fps: DataFrame) -> DataFrame:
    """Links of fingerprints at most two bits apart, in work proportional to their number.

    Two such fingerprints share a value that is at most one flipped bit from both.
    At most 65 distinct fingerprints share one value, so the windows stay small.
    """
    flips = F.array(F.col("fp"), *[F.col("fp").bitwiseXOR(F.shiftleft(F.lit(1).cast("long"), i)) for i in range(64)])
    shared = fps.distinct().select("fp", F.explode(flips).alias("value"))
    return (
        shared.select("fp", F.min("fp").over(Window.partitionBy("value")).alias("other")).where("fp != other").distinct()
    )


def fingerprint_groups(fps: DataFrame, most: int = CELL_MEMBERS) -> DataFrame:
    """``fp`` and ``root``: distinct fingerprints linked to others, and the group each is in.

    ``fps`` has one column ``fp`` of distinct longs.
    """
    cells = _cells(fps).repartition("cell").sortWithinPartitions("cell", "fp")
    found = settle(cells.select("cell", "fp").mapInArrow(_cell_links(most), "fp long, other long").distinct(), "pairs")
    links = found.where("other is not null").union(_flip_links(found.where("other is null").select("fp")))
    return components(links).select(F.col("node").alias("fp"), "root")


def near_duplicates(docs: DataFrame, shingle: int = 3, most: int = CELL_MEMBERS) -> DataFrame:
    """Every document's fingerprint and the smallest doc_id of its group of near copies.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.  Returns
    ``doc_id``, ``fp`` (long) and ``component_id``, one row per row of ``docs``.
    Documents link if their fingerprints differ in at most BITS bits, and a
    group is all that links reach.  Null and empty texts have fingerprint 0 and link
    like others.  Rows that repeat a doc_id give repeated rows.  A null doc_id is
    kept and never names a group.
    """
    marked = settle(fingerprints(docs, shingle), "fingerprints")
    texts = settle(marked.groupBy("fp").agg(F.min("doc_id").alias("least")), "distinct-fingerprints")
    groups = fingerprint_groups(texts.select("fp"), most)
    named = texts.join(groups, "fp", "left").withColumn("root", F.coalesce("root", "fp"))
    ids = named.groupBy("root").agg(F.min("least").alias("component_id"))
    # A fingerprint shared by very many documents makes this join uneven; adaptive execution splits it.
    return marked.join(named.join(ids, "root").select("fp", "component_id"), "fp").select("doc_id", "fp", "component_id")


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and group of every document: 3-word shingles, links at 2 bits or fewer."""
    found = near_duplicates(read(spark, folder, "documents"))
    return found.select("doc_id", F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"), "component_id")
