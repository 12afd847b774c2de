"""Find documents that hold benchmark questions, also with other numbers, names or units.

Texts become templates: lower-case words without punctuation, with typed placeholders
for numbers, names and units.  Windows of template words are matched by hash.  What
stands in the placeholders must then agree: a name or unit of the question has to become
the same one wherever it occurs in the copy.  Numbers beside a plain word may each change,
since equal numbers often count different things.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from billrun.llm.common import once, read, settle

#: Template words that are matched at once; a shorter question is matched as a whole.
WINDOW = 8
#: Questions of fewer words are ordinary phrases and match nothing.
LEAST_WORDS = 4
#: Share of a question's windows that a document must hold.
COVERED = 0.5
UNITS = "mm|cm|m|km|mg|g|kg|t|ml|l|s|min|h|hours?|minutes?|seconds?|days?|weeks?|months?|years?|miles?|feet|inch(?:es)?|pounds?|ounces?|gallons?|dollars?|cents?|euros?|percent|degrees?|meters?|metres?|litres?|liters?"
#: Benchmark windows up to which every task gets all of them.
BROADCAST_WINDOWS = 1_000_000


def _marked(text: Column, names: bool = True) -> Column:
    """Words of a text; numbers start with #, names with @ and units with ~, their values kept."""
    out = F.coalesce(text, F.lit(""))
    if names:  # a capitalised word after a word that is not: no start of a sentence
        out = F.regexp_replace(out, r"(?<=\p{Ll},? )(\p{Lu}\p{Ll}+)", "\u0001$1")
    out = F.regexp_replace(F.lower(out), r"(?<=\p{N})[.,](?=\p{N})", "\u0002")
    out = F.regexp_replace(out, r"[^\p{L}\p{M}\p{N}\s\x01\x02]+", "")
    out = F.regexp_replace(out, r"(?<![\p{L}\p{N}\x02])(\p{N})", "#$1")
    out = F.regexp_replace(out, rf"(#[\p{{N}}\x02]+\s*)({UNITS})(?![\p{{L}}\p{{N}}])", "$1 ~$2")
    return F.split(F.trim(F.regexp_replace(F.translate(out, "\u0001", "@"), r"\s+", " ")), " ")


def _hashed(df: DataFrame, words: Column, length: int, *keep: str) -> DataFrame:
    """One row for each window of ``length`` marked words: its place and hash, placeholders without their values."""

    def windows(plain: Column) -> Column:
        spots = F.transform(F.sequence(F.lit(1), F.size(plain) - length + 1), lambda i: F.xxhash64(F.slice(plain, i, length)))
        return F.when(F.size(plain) >= length, spots)

    plain = F.split(F.regexp_replace(F.array_join(words, " "), r"([#@~])[^ ]*", "$1"), " ")
    # The outer form, since the other one makes Spark compute all windows for a filter first.
    return df.select(*keep, F.posexplode_outer(once(plain, windows)).alias("at", "hash")).where("hash is not null")


def find_leaks(docs: DataFrame, benchmark: DataFrame, covered: float = COVERED) -> DataFrame:
    """Documents and the benchmark questions they hold.

    ``docs`` needs ``doc_id`` and ``text``, ``benchmark`` ``item_id`` and ``text``; other
    columns are ignored.  Returns ``doc_id``, ``item_id`` and ``share``, the part of the
    question's windows found, at least ``covered``.  Null and empty texts hold nothing.
    Rows that repeat a doc_id or item_id count as one; null ids match nothing.  Questions of
    under ``LEAST_WORDS`` words match nothing; a copy of one of under ``WINDOW`` words has
    to hold all of it.
    """
    items = benchmark.where("item_id is not null").select("item_id", "text")
    # Upper-case and lower-case copies show no names, so questions are matched with and without them.
    items = items.select("item_id", _marked(F.col("text")).alias("words")).union(items.select("item_id", _marked(F.col("text"), names=False)))
    items = settle(items.distinct().withColumn("version", F.xxhash64("words")), "benchmark-words")
    short = [r.n for r in items.select(F.size("words").alias("n")).where(F.col("n").between(LEAST_WORDS, WINDOW - 1)).distinct().collect()]
    lengths = [WINDOW, *sorted(short)]
    whole = [items if n == WINDOW else items.where(F.size("words") == n) for n in lengths]
    asked = settle(reduce(DataFrame.union, [_hashed(some, F.col("words"), n, "item_id", "version", "words") for some, n in zip(whole, lengths)]), "benchmark-windows")
    sizes = asked.groupBy("item_id", "version").agg((F.max("at") + 1).alias("windows"))
    keys = asked.select("item_id", "version", F.col("at").alias("item_at"), "hash")
    if keys.count() <= BROADCAST_WINDOWS:
        keys = F.broadcast(keys)
    texts = docs.where("doc_id is not null").select("doc_id", F.col("text").alias("said"))
    spread = reduce(DataFrame.union, [_hashed(texts, _marked(F.col("said")), n, "doc_id") for n in lengths])
    hits = settle(spread.join(keys, "hash").select("doc_id", "item_id", "version", "item_at", "at").distinct(), "benchmark-hits")

    # Values in placeholders, for the documents and questions that have any.
    slots = asked.where(F.exists("words", lambda w: w.substr(1, 1).isin("#", "@", "~"))).select("item_id", "version", "words").distinct()
    pairs = hits.join(slots, ["item_id", "version"])
    ids = pairs.select("doc_id").distinct()
    own = texts.join(ids, "doc_id", "left_semi").select("doc_id", _marked(F.col("said")).alias("own"))
    place = F.explode(F.sequence(F.lit(1), F.lit(WINDOW)))
    shift = (F.col("at") - F.col("item_at")).alias("shift")
    beside_plain = F.expr("exists(slice(words, greatest(item_at + i - 1, 1), if(item_at + i > 1, 3, 2)), w -> substr(w, 1, 1) not in ('#', '@', '~'))")
    values = (
        pairs.join(own, "doc_id").select("doc_id", "item_id", "version", shift, "item_at", "at", "words", "own", place.alias("i"))
        .select("doc_id", "item_id", "version", "shift", F.expr("try_element_at(words, item_at + i)").alias("asked"), F.expr("try_element_at(own, at + i)").alias("found"), beside_plain.alias("beside_plain"))
        .where(F.col("asked").substr(1, 1).isin("@", "~") | F.col("asked").startswith("#") & ~F.col("beside_plain"))
    )
    torn = values.groupBy("doc_id", "item_id", "version", "shift", "asked").agg(F.min("found").alias("a"), F.max("found").alias("b")).where("a != b")
    # Only windows that hold such a value are lost.
    lost = (
        pairs.withColumn("shift", shift).join(torn, ["doc_id", "item_id", "version", "shift"])
        .where(F.expr(f"array_contains(slice(words, item_at + 1, {WINDOW}), asked)")).select("doc_id", "item_id", "version", "item_at", "at").distinct()
    )
    sound = hits.join(lost, ["doc_id", "item_id", "version", "item_at", "at"], "left_anti")
    held = sound.select("doc_id", "item_id", "version", "item_at").distinct().groupBy("doc_id", "item_id", "version").agg(F.count("*").alias("n"))
    share = held.join(sizes, ["item_id", "version"]).withColumn("share", F.col("n") / F.col("windows"))
    return share.where(F.col("share") >= covered).groupBy("doc_id", "item_id").agg(F.max("share").alias("share"))


def leaked_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents that hold at least half of a benchmark question."""
    return find_leaks(read(spark, folder, "documents"), read(spark, folder, "benchmark"))
