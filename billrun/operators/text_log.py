"""Parsing legacy text delivery logs into structured events.

Input is a table of physical lines: ``file_name, line_no, line``.  An entry
starts at a line stamped ``yyyy-MM-dd HH:mm:ss,SSS - LEVEL - message``; lines
that follow without a stamp (multi-line errors, a torn last line) belong to
the entry before them.  Lines before a file's first entry are dropped.

Finding "the last stamped line at or before this line" is a running maximum
in line order.  To keep one large file from landing whole in one task, lines
are cut into fixed-size blocks: the running maximum is taken inside each
block, and a small per-file table of block maxima carries the value across
block boundaries.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

STAMP = r"^(\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2},\d{3}) - ([A-Z]+) - "
BLOCK_LINES = 1 << 16

# The three message forms of the text logs, with recipient A and customer C.
SENT_FORM = r"(?s)^Email sent to (.*?) for cu_id (.*)$"
FAILED_FORM = r"(?s)^Failed to send email to (.*?) for cu_id (.*?): (.*)$"
MISSING_FORM = r"(?s)^PDF not found for cu_id (.*?): (.*)$"


def drop_trailing_cr(line: Column) -> Column:
    """The line without one trailing CR (files written with CR LF endings)."""
    return F.when(line.endswith("\r"), F.expr("substring(line, 1, char_length(line) - 1)")).otherwise(
        line
    )


def entry_starts(lines: DataFrame, block_lines: int = BLOCK_LINES) -> DataFrame:
    """Each line with ``entry_line``, the line number of the entry it belongs to."""
    text = (
        lines.select("file_name", "line_no", "line")
        .where(F.col("file_name").isNotNull())
        .withColumn("line", drop_trailing_cr(F.col("line")))
    )
    text = text.withColumn("is_start", F.col("line").rlike("(?s)" + STAMP))
    text = text.withColumn("block", F.floor((F.col("line_no") - 1) / block_lines))
    start_no = F.when(F.col("is_start"), F.col("line_no"))
    in_block = Window.partitionBy("file_name", "block").orderBy("line_no").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    block_max = text.groupBy("file_name", "block").agg(F.max(start_no).alias("block_start"))
    text = text.withColumn("start_in_block", F.max(start_no).over(in_block))
    earlier_blocks = Window.partitionBy("file_name").orderBy("block").rowsBetween(
        Window.unboundedPreceding, -1
    )
    carry = block_max.select(
        "file_name", "block", F.max("block_start").over(earlier_blocks).alias("carry_in")
    )
    joined = text.join(carry, ["file_name", "block"], "left")
    return joined.withColumn(
        "entry_line", F.coalesce(F.col("start_in_block"), F.col("carry_in"))
    ).where(F.col("entry_line").isNotNull())


def stamp_time(stamp: Column) -> Column:
    """``yyyy-MM-dd HH:mm:ss,SSS`` as a timestamp without time zone.

    Built from its fields, so an impossible date such as 02-30 gives null
    instead of failing the job.
    """
    def part(start: int, length: int) -> Column:
        return F.substring(stamp, start, length).cast("int")

    seconds = F.concat(F.substring(stamp, 18, 2), F.lit("."), F.substring(stamp, 21, 3)).cast(
        "decimal(9,6)"
    )
    return F.try_make_timestamp_ntz(part(1, 4), part(6, 2), part(9, 2), part(12, 2), part(15, 2), seconds)


def ingest_text_log(lines: DataFrame, block_lines: int = BLOCK_LINES) -> DataFrame:
    """One structured event per log entry.

    Columns: ``file_name, line_no, ts, level, message, status, cu_id, recipient``.
    """
    placed = entry_starts(lines, block_lines)
    entries = placed.groupBy("file_name", "entry_line").agg(
        F.array_sort(F.collect_list(F.struct("line_no", "line"))).alias("parts")
    )
    full = F.array_join(F.transform(F.col("parts"), lambda p: p["line"]), "\n")
    entries = entries.select(
        "file_name", F.col("entry_line").alias("line_no"), full.alias("text")
    )
    stamp = F.regexp_extract(F.col("text"), "(?s)" + STAMP, 1)
    level = F.regexp_extract(F.col("text"), "(?s)" + STAMP, 2)
    message = F.regexp_extract(F.col("text"), "(?s)" + STAMP + "(.*)$", 3)
    events = entries.select(
        "file_name", "line_no",
        stamp_time(stamp).alias("ts"),
        level.alias("level"),
        message.alias("message"),
    )
    return parse_message(events)


def parse_message(events: DataFrame) -> DataFrame:
    """Add ``status, cu_id, recipient`` from the three known message forms."""
    msg = F.col("message")
    sent, failed, missing = msg.rlike(SENT_FORM), msg.rlike(FAILED_FORM), msg.rlike(MISSING_FORM)
    status = (
        F.when(sent, F.lit("sent")).when(failed, F.lit("failed")).when(missing, F.lit("missing_statement"))
    )
    cu_id = (
        F.when(sent, F.regexp_extract(msg, SENT_FORM, 2))
        .when(failed, F.regexp_extract(msg, FAILED_FORM, 2))
        .when(missing, F.regexp_extract(msg, MISSING_FORM, 1))
    )
    recipient = F.when(sent, F.regexp_extract(msg, SENT_FORM, 1)).when(
        failed, F.regexp_extract(msg, FAILED_FORM, 1)
    )
    return events.select(
        "file_name", "line_no", "ts", "level", "message",
        status.alias("status"), cu_id.alias("cu_id"), recipient.alias("recipient"),
    )


def legacy_log_send_counts(events: DataFrame) -> DataFrame:
    """Per host and day of the text logs: entries, sends, failures, missing files, errors."""
    host = F.regexp_extract(F.col("file_name"), r"([^/]+)/[^/]*$", 1)
    day = F.regexp_extract(F.substring_index(F.col("file_name"), "/", -1), r"(\d{8})", 1)
    return events.groupBy(host.alias("host"), day.alias("log_day")).agg(
        F.count(F.lit(1)).alias("entries"),
        F.count(F.when(F.col("status") == "sent", 1)).alias("sent"),
        F.count(F.when(F.col("status") == "failed", 1)).alias("failed"),
        F.count(F.when(F.col("status") == "missing_statement", 1)).alias("missing_statement"),
        F.count(F.when(F.col("level") == "ERROR", 1)).alias("errors"),
    )
