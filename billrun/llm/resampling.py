"""Keep the documents that a target corpus could have produced.

Two generative models give the probability that a document holds a hashed n-gram:
one from target documents, one from the raw corpus.  A document's importance weight
is the ratio of its probabilities under both.  Adding Gumbel noise to the logarithms
and keeping the top k draws k documents without replacement by their weights.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from billrun.llm.common import ARRAYS, add_arrays, array_batch, read, utf8

#: Hashed single words that the models tell apart, and as many pairs of neighbours after them.
SINGLE = 1 << 20
BUCKETS = 2 * SINGLE
#: Labelled documents used at most, of each kind: wanted and unwanted.
LABELLED = 20_000
#: Standard deviations by which an n-gram must differ between the models to count.
CERTAIN = 4.0
#: Counts of this many buckets travel together.
CHUNK = 1 << 14
#: Buckets in which no word falls: a word twice in a row.
TWICE = 0
MARKS = bytes(c for c in range(33, 127) if not chr(c).isalnum())
MEMO_WORDS = 300_000
#: An odd factor whose product's upper 20 bits hash a pair.
PAIR_HASH = np.uint64(0x9E3779B97F4A7C15)


class Words(dict):
    """Bucket of each word's letters and digits, and of the marks around them (-1: none)."""

    def __missing__(self, word: bytes) -> int:
        core = word.strip(MARKS)
        marks = word.replace(core, b"", 1) if core else word
        first = xxhash.xxh64_intdigest(core or b" " + marks) % (SINGLE - 1) + 1
        second = xxhash.xxh64_intdigest(b" " + marks) % (SINGLE - 1) + 1 if core and marks else first
        self[word] = out = first << 32 | second
        return out


def ngrams(text: bytes, words: Words) -> np.ndarray:
    """The distinct buckets of a document's words, their marks, pairs of neighbours and words repeated in a row."""
    found = text.lower().split()
    both = np.fromiter(map(words.__getitem__, found), np.int64, len(found))
    if len(words) > MEMO_WORDS:
        words.clear()
    core = both >> 32
    twice = [TWICE] if (core[1:] == core[:-1]).sum() > len(core) // 20 + 1 else []
    pairs = ((core[:-1] << 20 | core[1:]).astype(np.uint64) * PAIR_HASH >> np.uint64(44)) + np.uint64(SINGLE)
    return np.unique(np.concatenate([part.astype(np.int32) for part in (core, both & 0xFFFFFFFF, pairs, np.array(twice, np.int64))]))


@dataclass
class Ratio:
    """Log ratio of the target and raw models for each bucket, and the least score that is kept."""

    weights: np.ndarray
    least: float = -np.inf

    def score(self, grams: np.ndarray) -> float:
        return float(self.weights[grams].sum(dtype=np.float64))


def document_counts(docs: DataFrame, wanted: set[int]) -> tuple[np.ndarray, np.ndarray, int, int]:
    """In how many documents each bucket occurs: of all documents, and of those in ``wanted``."""
    ids = docs.sparkSession.sparkContext.broadcast(wanted)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # The last bucket's neighbour counts documents.
        counts, words, own = np.zeros((2, BUCKETS + CHUNK), np.int32), Words(), ids.value
        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                grams = ngrams(text.as_py(), words)
                for kind in (0, 1) if doc_id in own else (0,):
                    counts[kind, grams] += 1
                    counts[kind, BUCKETS] += 1
        for i in range(0, BUCKETS + CHUNK, CHUNK):
            if counts[:, i : i + CHUNK].any():
                yield array_batch(i, counts[:, i : i + CHUNK].astype(np.int64))

    parts = docs.select(F.col("doc_id").cast("long"), utf8()).mapInArrow(count, ARRAYS)
    out = np.zeros((2, BUCKETS + CHUNK), np.int64)
    for at, counts in add_arrays(parts, np.int64).items():  # the size of the model
        out[:, at : at + CHUNK] = counts.reshape(2, CHUNK)
    ids.unpersist()
    return out[0, :BUCKETS], out[1, :BUCKETS], int(out[0, BUCKETS]), int(out[1, BUCKETS])


def fit_ratio(docs: DataFrame, wanted: set[int]) -> Ratio:
    """Models from all of ``docs`` and from the documents in ``wanted``.

    An n-gram whose frequencies differ by less than chance explains weighs nothing, so
    that long documents do not gather noise.
    """
    raw, target, n_raw, n_target = document_counts(docs, wanted)
    expected = raw * (n_target / max(n_raw, 1))
    # Documents outside the target make ordinary words and pairs look rarer in the raw corpus; the median ratio of each undoes that.
    for own in (slice(0, SINGLE), slice(SINGLE, BUCKETS)):
        known = expected[own] > 100
        if known.any():
            expected[own] *= np.median(target[own][known] / expected[own][known])
    weights = np.log((target + 1) / (expected + 1))
    # Poisson deviance: the square of the standard deviations for large counts, and right for small ones.
    surprise = 2 * (target * np.log(np.maximum(target, 1) / np.maximum(expected, 1e-9)) - (target - expected))
    weights[surprise < CERTAIN**2] = 0
    return Ratio(weights.astype(np.float32))


def scores(docs: DataFrame, ratio: Ratio, seed: int) -> DataFrame:
    """``doc_id``, ``log_weight`` and ``drawn``, the log weight with Gumbel noise seeded by doc_id."""
    model = docs.sparkSession.sparkContext.broadcast(ratio)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, own = Words(), model.value
        for batch in batches:
            found = [own.score(ngrams(text.as_py(), words)) for text in batch.column(1)]
            even = [(xxhash.xxh64_intdigest(str(i), seed) + 0.5) / 2**64 for i in batch.column(0).to_pylist()]
            drawn = np.array(found) - np.log(-np.log(np.clip(even, 1e-15, 1 - 1e-15)))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.float64()), pa.array(drawn, pa.float64())], ["doc_id", "log_weight", "drawn"])

    return docs.select(F.col("doc_id").cast("long"), utf8()).mapInArrow(run, "doc_id long, log_weight double, drawn double")


def _labelled(labels: DataFrame, most: int) -> dict[int, bool]:
    """doc_id -> wanted, for at most ``most`` labelled documents of each kind, by smallest hash."""
    good = F.expr("quality = 1 and coalesce(toxic, 0) = 0")
    known = labels.where("doc_id is not null and quality is not null").groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(F.min(good).alias("good"))
    rows = [known.where(F.col("good") == kind).orderBy(F.xxhash64("doc_id"), "doc_id").limit(most).collect() for kind in (True, False)]
    return {r.doc_id: r.good for some in rows for r in some}


def resample(docs: DataFrame, labels: DataFrame, labelled: int = LABELLED, seed: int = 17) -> DataFrame:
    """Draw the documents that resemble the wanted ones, without replacement.

    ``docs`` needs ``doc_id`` and ``text``, ``labels`` ``doc_id``, ``quality`` and
    ``toxic``; other columns are ignored.  Wanted documents have quality 1 and are not
    toxic.  At most ``labelled`` labelled documents of each kind are used.  The raw model
    covers all documents.  k is the number of documents drawn above the score that best
    parts wanted from unwanted labelled documents.

    Returns ``doc_id``, ``log_weight`` and ``drawn`` of the k documents drawn.  Without
    labels of both kinds nothing can be told apart and all are kept.  Null and empty
    texts have log weight 0.  Rows with the same doc_id and text share their fate; a
    null doc_id is treated like any other.
    """
    known = _labelled(labels, labelled)
    wanted = {i for i, good in known.items() if good}
    if not wanted or len(wanted) == len(known):
        return scores(docs, Ratio(np.zeros(BUCKETS, np.float32)), seed)
    ratio = fit_ratio(docs, wanted)
    ids = docs.sparkSession.createDataFrame([(i,) for i in known], "doc_id long")
    shown = scores(docs.join(F.broadcast(ids), "doc_id", "left_semi"), ratio, seed).select("doc_id", "drawn").collect()
    drawn = np.array([r.drawn for r in shown])
    good = np.array([known[r.doc_id] for r in shown], bool)
    order = np.argsort(drawn)
    # Cutting below the i-th loses the good ones before it and keeps the bad ones from it on.
    wrong = np.concatenate([[0], np.cumsum(good[order])]) + (~good).sum() - np.concatenate([[0], np.cumsum(~good[order])])
    cut = int(np.argmin(wrong))
    ratio.least = -np.inf if cut == 0 else np.inf if cut == len(order) else float(drawn[order[cut - 1 : cut + 1]].mean())
    return scores(docs, ratio, seed).where(F.col("drawn") >= float(ratio.least))


def resampled_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The documents drawn as good ones, with their weights."""
    return resample(read(spark, folder, "documents"), read(spark, folder, "labels"))
