"""Score whole documents by a language model trained on the corpus itself.

Word counts cover all training documents.  The most frequent words form the vocabulary
of a gated recurrent model; any other word is one symbol to it, and counts share that
symbol's probability among them.  The model starts from a few documents.  Then every
task trains a copy on its own part of the corpus, and the copies are averaged.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from billrun.llm import gated_lm
from billrun.llm.common import ARRAYS, add_arrays, array_batch, read, settle, utf8

#: Words whose counts every task knows; the counts of others are joined.
KNOWN_WORDS = 150_000
#: Documents on which the model starts.
START_DOCUMENTS = 1500
#: The document's end, as a word that no text can hold.
END = b""
#: Numbers of the end and of any word outside the model's vocabulary.
END_AT, OTHER_AT = 0, 1
PARTS = "row long, doc_id long, held_out boolean, word binary, n_tokens long, n_known long, base double, score double"


def count_words(docs: DataFrame, most: int = 500_000) -> DataFrame:
    """``word`` (lower-case UTF-8) and its count ``c`` in all documents; the empty word counts their ends."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter = Counter()

        def out():
            return pa.RecordBatch.from_arrays([pa.array(counts.keys(), pa.binary()), pa.array(counts.values(), pa.int64())], ["word", "c"])

        for batch in batches:
            for text in batch.column(0):
                counts.update(text.as_py().lower().split())
                counts[END] += 1
                if len(counts) > most:
                    yield out()
                    counts.clear()
        if counts:
            yield out()

    return docs.select(utf8()).mapInArrow(run, "word binary, c long").groupBy("word").agg(F.sum("c").alias("c"))


class Lexicon:
    """The most frequent words in order, their counts, and the totals of the corpus."""

    def __init__(self, rows: list, tokens: int, words: int):
        common = [(bytes(r.word), r.c) for r in rows if bytes(r.word) != END]
        ends = next((r.c for r in rows if bytes(r.word) == END), 0)
        self.place = {word: i + 2 for i, (word, _) in enumerate(common)} | {END: END_AT}
        self.counts = np.array([ends, 0, *(c for _, c in common)], np.int64)
        self.tokens, self.words = tokens, words
        own = self.counts[: gated_lm.WORDS]
        self.other_tokens, self.other_words = tokens - int(own.sum()), words - int((own > 0).sum())
        self.model_counts = np.pad(own, (0, gated_lm.WORDS - len(own))).astype(float)
        self.model_counts[OTHER_AT] = self.other_tokens + 1

    def numbers(self, text: bytes) -> tuple[np.ndarray, list[bytes]]:
        """The text's words and end as places in the order, -1 for words outside it, and those words."""
        found = text.lower().split()
        place = np.fromiter(map(self.place.get, found, [-1] * len(found)), np.int64, len(found))
        return np.append(place, END_AT), [found[i] for i in np.flatnonzero(place < 0)]


def _symbols(places: np.ndarray) -> np.ndarray:
    return np.where((places < 0) | (places >= gated_lm.WORDS), OTHER_AT, places).astype(np.int32)


def train_model(docs: DataFrame, lexicon: Lexicon, start: int = START_DOCUMENTS) -> dict[str, np.ndarray]:
    """A model trained on all of ``docs``, one pass in parts whose results are averaged by their words."""
    spark = docs.sparkSession
    words = spark.sparkContext.broadcast(lexicon)
    model = gated_lm.new_model(lexicon.model_counts)
    names = list(model)

    def average(docs: DataFrame, model: dict) -> dict:
        given = spark.sparkContext.broadcast(model)

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            own, seen = given.value, 0
            for batch in batches:
                texts = [_symbols(words.value.numbers(text.as_py())[0]) for text in batch.column(0)]
                if texts:
                    own, seen = gated_lm.train(own, texts), seen + sum(map(len, texts))
            if seen:
                yield array_batch(-1, np.array([seen], np.float64))
                for i, name in enumerate(names):
                    yield array_batch(i, own[name].astype(np.float64) * seen)

        sums = add_arrays(docs.select(utf8()).mapInArrow(run, ARRAYS), np.float64)
        if not sums:
            return model
        return {name: (sums[i] / sums[-1]).astype(np.float32).reshape(model[name].shape) for i, name in enumerate(names)}

    # Picked by id, so that only the chosen texts move.
    order = F.xxhash64("doc_id"), F.col("doc_id")
    ids = docs.select("doc_id").distinct().orderBy(*order).limit(start)
    first = docs.select("doc_id", "text").join(F.broadcast(ids), "doc_id", "left_semi").repartition(1).sortWithinPartitions(*order, F.xxhash64("text"))
    return average(docs, average(first, model))


def _most_frequent(counts: DataFrame, known: int) -> list:
    """At most ``known`` words with their counts, the most frequent first, and the end; words with equal counts are all in or all out."""
    least, words = None, 0
    for row in counts.groupBy("c").agg(F.count("*").alias("n")).orderBy(F.desc("c")).limit(known).collect():
        words += row.n
        if words > known:
            break
        least = row.c
    frequent = (F.col("word") == F.lit(bytearray(END))) | (F.col("c") >= F.lit(least).cast("long"))
    return sorted(counts.where(frequent).collect(), key=lambda r: (-r.c, bytes(r.word)))


def score_texts(docs: DataFrame, held_out: str, known: int = KNOWN_WORDS) -> DataFrame:
    """The log10 probability of every whole document, from a model that never saw the held-out ones.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.  ``held_out`` is a
    condition on doc_id; where it is true, the document is only scored, and a null doc_id
    counts as held out.  Returns one row per row of ``docs``: ``doc_id``, ``held_out``,
    ``n_tokens`` (words and the end), ``n_known`` (tokens seen in training),
    ``train_tokens``, ``base_score`` (single words, add-one smoothing) and ``score``.  A null
    or empty text is its end alone.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").withColumn("held_out", F.coalesce(F.expr(held_out), F.lit(True)))
    learned = docs.where(~F.col("held_out"))
    counts = settle(count_words(learned), "word-counts")
    total = counts.agg(F.coalesce(F.sum("c"), F.lit(0)), F.count("*")).first()
    lexicon = Lexicon(_most_frequent(counts, known), *total)
    model = train_model(learned, lexicon)
    words, trained = spark.sparkContext.broadcast(lexicon), spark.sparkContext.broadcast(model)
    whole, other = total[0] + total[1] + 1, lexicon.other_tokens + lexicon.other_words + 1

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lexicon = words.value
        logs = np.log10(lexicon.counts + 1.0)
        for batch in batches:
            if not batch.num_rows:
                continue
            columns, rare, texts = [], [], []
            for row, text in zip(batch.column(0).to_pylist(), batch.column(3)):
                places, unknown = lexicon.numbers(text.as_py())
                own = places[places >= 0]
                shared = own[own >= gated_lm.WORDS]
                n_other = len(unknown) + len(shared)
                # The words outside the order follow from the join: both sums still lack their counts.
                columns.append((len(places), int((lexicon.counts[own] > 0).sum()), logs[own].sum() - len(places) * np.log10(whole), logs[shared].sum() - n_other * np.log10(other)))
                texts.append(_symbols(places))
                rare += [(row, word, n) for word, n in Counter(unknown).items()]
            tokens, seen, base, score = map(np.array, zip(*columns))
            score = score + gated_lm.log_likelihoods(trained.value, texts) / np.log(10)
            no = pa.nulls(len(tokens), pa.binary())
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], no, pa.array(tokens), pa.array(seen), pa.array(base), pa.array(score)], names)
            if rare:
                rows, word, n = zip(*rare)
                empty = [pa.nulls(len(n), kind) for kind in (pa.int64(), pa.bool_(), pa.int64(), pa.float64(), pa.float64())]
                yield pa.RecordBatch.from_arrays([pa.array(rows, pa.int64()), empty[0], empty[1], pa.array(word, pa.binary()), pa.array(n, pa.int64()), *empty[2:]], names)

    names = [part.split()[0] for part in PARTS.split(", ")]
    read_once = docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", "held_out", utf8())
    parts = settle(read_once.mapInArrow(run, PARTS), "scored-parts")
    rare = parts.where("word is not null").select("row", "word", "n_tokens").join(counts, "word", "left")
    log = F.col("n_tokens") * F.log10(F.coalesce("c", F.lit(0)) + 1.0)
    more = rare.groupBy("row").agg(F.sum(log).alias("more"), F.sum(F.when(F.col("c") > 0, F.col("n_tokens"))).alias("seen"))
    more_log, more_seen = F.coalesce("more", F.lit(0.0)), F.coalesce("seen", F.lit(0))
    return parts.where("word is null").join(more, "row", "left").select(
        "doc_id", "held_out", "n_tokens", (F.col("n_known") + more_seen).alias("n_known"), F.lit(total[0]).cast("long").alias("train_tokens"),
        (F.col("base") + more_log).alias("base_score"), (F.col("score") + more_log).alias("score"),
    )


def score_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Scores of all documents; a seventh of them is held out."""
    return score_texts(read(spark, folder, "documents"), "crc32(cast(cast(doc_id as string) as binary)) % 7 = 2")
