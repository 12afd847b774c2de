"""Drop lines that recur across documents, variable fields aside.

Lines are sorted into a tree of fixed depth, as log parsers do: by their number of
words, then by their first words, with numbers and codes masked.  In each leaf, the most
widespread lines set templates; lines that share most of a template's words in place, one
of them not a number or code, belong to it, and the places where they differ are its
variable fields.  A template found in enough documents is boilerplate.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from billrun.llm.common import once, read, settle

#: First words that lead through the tree.
LEADING = 3
#: Share of words in place that a line has in common with its template.
ALIKE = 0.8
#: Stands for a field; no word is blank.
FIELD = " "
#: Documents in which a template must occur to be dropped.
RECURRING = 3


def _words(line: Column) -> Column:
    for blank in "\t\x0b\x0c\r":
        line = F.replace(line, F.lit(blank), F.lit(" "))
    return F.array_remove(F.split(line, " "), "")


def _masked(word: Column) -> Column:
    """A word with a digit is a field: a number, date, price, address or code."""
    return F.when(word.rlike("[0-9]"), FIELD).otherwise(word)


def _masked_line(words: Column) -> Column:
    """Fields masked, unless the line has nothing else: years, results and rows of figures only recur exactly."""
    masked = F.transform(words, _masked)
    return F.when(F.exists(masked, lambda word: word != FIELD), masked).otherwise(words)


def _lines_in_busy_leaves(docs: DataFrame, recurring: int) -> DataFrame:
    """``doc_id`` and ``busy``, the hashes of its lines whose leaf occurs in ``recurring`` documents or more.

    No template can recur in any other leaf.  A leaf follows from a line's length and
    first words alone, so most lines are never looked at in full.
    """
    # The outer form, since the other one makes Spark compute all lines for a filter first.
    every = docs.select("doc_id", F.explode_outer(F.array_distinct(F.split("text", "\n"))).alias("line"))
    words = every.withColumn("words", _words(F.col("line")))
    leaf = F.xxhash64(F.size("words"), *[_masked(F.get("words", F.lit(i))) for i in range(LEADING)])
    leaves = settle(words.select("doc_id", F.xxhash64("line").alias("line"), F.size("words").alias("n"), leaf.alias("leaf")), "leaves")
    leaves = leaves.where("n > 0")
    busy = leaves.select("doc_id", "leaf").distinct().groupBy("leaf").agg(F.count("*").alias("docs")).where(F.col("docs") >= recurring)
    # At most a document's own lines.
    return settle(leaves.join(busy, "leaf", "left_semi").groupBy("doc_id").agg(F.collect_set("line").alias("busy")), "busy-lines")


def _blocks(words: Column, leaf: Column) -> Column:
    """Keys of a masked line; any two lines of a leaf that are alike share at least one.

    The words after the leading ones are cut into one piece more than alike lines have
    places that differ, so one piece is the same in both.
    """
    n = F.size(words)
    pieces = n - F.ceil(n * ALIKE) + 1

    def key(i: Column) -> Column:
        start, end = (F.floor(j * (n - LEADING) / pieces).cast("int") for j in (i, i + 1))
        return F.xxhash64(leaf, i, F.slice(words, start + LEADING + 1, end - start))

    return F.when(pieces > 1, F.transform(F.sequence(F.lit(0), (pieces - 1).cast("int")), key))


def _in_templates(kinds: DataFrame, held: DataFrame, recurring: int) -> list[DataFrame]:
    """``masked`` of lines that belong to a template with others, one table for each round.

    In each round, the most widespread lines of every block set templates.  Lines of a
    template in enough documents are settled; the others go on until each has set one.
    Every round tries more templates a block, so that few rounds are needed.
    """
    words = kinds.select("masked", "words")
    left = settle(kinds.select("masked", "docs", F.explode(_blocks(F.col("words"), F.col("leaf"))).alias("block")), "all-blocks")
    # A line cannot set a template if all its blocks together are in too few documents.
    shared = left.groupBy("block").agg(F.sum("docs").alias("most"), F.count("*").alias("n")).where("n > 1")
    left = left.join(shared, "block").select("masked", "docs", "block", "most")
    reach = left.groupBy("masked").agg((F.sum(F.col("most") - F.col("docs")) + F.max("docs")).alias("reach")).where(F.col("reach") < recurring)
    left = left.join(reach, "masked", "left").select("masked", "docs", F.col("reach").isNotNull().alias("tried"), "block")
    found, tops = [], 1
    while True:
        # Only a block with several lines, one of them yet to be tried, can hold another template.
        full = left.groupBy("block").agg(F.count("*").alias("n"), F.bool_and("tried").alias("done"))
        left = settle(left.join(full.where((F.col("n") > 1) & ~F.col("done")), "block", "left_semi"), "blocks")
        if left.isEmpty():
            return found
        top = left.where("not tried").groupBy("block", F.pmod("masked", F.lit(tops))).agg(F.max(F.struct("docs", "masked")).alias("top"))
        pairs = settle(left.join(top.select("block", F.col("top.masked").alias("template")), "block").select("masked", "template").distinct(), "pairs")
        common = F.filter(F.zip_with("words", "other", lambda a, b: F.when(a == b, a)), lambda word: word.isNotNull())
        fits = (F.size(common) >= F.size("words") * ALIKE) & F.exists(common, lambda word: ~word.rlike("^ $|[0-9]"))
        others = words.select(F.col("masked").alias("template"), F.col("words").alias("other"))
        alike = settle(pairs.join(words, "masked").join(others, "template").where(fits).select("masked", "template"), "alike")
        # Counted from one row for each document and template, so that a template in every document is no hot key.
        often = held.join(alike, "masked").select("doc_id", "template").distinct().groupBy("template").agg(F.count("*").alias("docs")).where(F.col("docs") >= recurring)
        found.append(settle(alike.join(often, "template", "left_semi").select("masked").distinct(), "in-templates"))
        tried = pairs.select(F.col("template").alias("masked"), F.lit(True).alias("now")).distinct()
        left = left.join(found[-1], "masked", "left_anti").join(tried, "masked", "left")
        left = left.select("masked", "docs", (F.col("tried") | F.col("now").isNotNull()).alias("tried"), "block")
        tops *= 8


def recurring_lines(docs: DataFrame, recurring: int = RECURRING) -> DataFrame:
    """``doc_id`` and ``line`` (a hash) of lines whose template occurs in ``recurring`` documents or more."""
    own = F.filter(F.array_distinct(F.split("text", "\n")), lambda line: F.array_contains("busy", F.xxhash64(line)))
    texts = docs.join(_lines_in_busy_leaves(docs, recurring), "doc_id").select("doc_id", F.explode_outer(own).alias("text"))
    words = texts.withColumn("words", once(_words(F.col("text")), _masked_line))
    leaf = F.xxhash64(F.size("words"), F.slice("words", 1, LEADING))
    lines = settle(words.select("doc_id", F.xxhash64("text").alias("line"), F.xxhash64("words").alias("masked"), leaf.alias("leaf"), "words"), "lines")
    lines = lines.where("words is not null")
    spread = lines.select("doc_id", "leaf", "masked", "words").groupBy("leaf", "masked").agg(
        F.count_distinct("doc_id").alias("docs"), F.first("words").alias("words")
    )
    kinds = settle(spread, "masked-lines")
    found = [kinds.where(F.col("docs") >= recurring).select("masked"), *_in_templates(kinds, lines.select("doc_id", "masked"), recurring)]
    return lines.join(reduce(DataFrame.union, found).distinct(), "masked", "left_semi").select("doc_id", "line").distinct()


def drop_recurring_lines(docs: DataFrame, recurring: int = RECURRING) -> DataFrame:
    """Every document without the lines whose template recurs.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.  Returns
    ``doc_id``, ``text`` and ``dropped``, the number of lines taken out, one row per row
    of ``docs``.  A line within one document only, however often, stays, and so do blank
    lines; a line of one word counts like any other.  Null texts stay
    null; rows that repeat a doc_id count as one document; a document without an id
    neither makes lines recur nor loses any.
    """
    found = recurring_lines(docs.where("doc_id is not null").select("doc_id", "text"), recurring)
    drop = settle(found.groupBy("doc_id").agg(F.collect_set("line").alias("drop")), "dropped-lines")
    lines = F.split("text", "\n")
    left = F.filter(lines, lambda line: ~F.array_contains("drop", F.xxhash64(line)))
    joined = docs.select("doc_id", "text").join(drop, "doc_id", "left")
    return joined.select(
        "doc_id",
        F.when(F.col("drop").isNull(), F.col("text")).otherwise(F.array_join(left, "\n")).alias("text"),
        F.when(F.col("drop").isNull(), 0).otherwise(F.size(lines) - F.size(left)).cast("long").alias("dropped"),
    )


def documents_without_boilerplate(spark: SparkSession, folder: str) -> DataFrame:
    """All documents without lines whose template recurs in three documents or more."""
    return drop_recurring_lines(read(spark, folder, "documents"))
