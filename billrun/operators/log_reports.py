"""Reports over the delivery log.

At-least-once logging repeats some rows identically, so most reports first
drop exact repeats (a map-side partial de-duplication, then one shuffle).
"Latest status" picks, per key, the row with the greatest ``ts``; on a tie
``sent`` wins, then ``failed``, then the alphabetically first status.  It is
computed as a ``min`` over a struct sort key, which Spark aggregates partially
on each task, so a customer with many events never lands whole in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

STATUSES = ["sent", "failed", "missing_statement", "no_email", "invalid_header"]


def distinct_events(log: DataFrame) -> DataFrame:
    """The log without identical repeated rows."""
    return log.dropDuplicates()


def _time_left(ts: Column) -> Column:
    """Time from ``ts`` to the end of the calendar: later times are smaller, in any session time zone."""
    return F.expr("TIMESTAMP_NTZ'9999-12-31 00:00:00'") - ts


def _status_rank(status: Column) -> Column:
    return F.when(status == "sent", 0).when(status == "failed", 1).otherwise(2)


def latest_sort_key(ts: Column, status: Column) -> Column:
    """Smallest key = latest ts, then sent, then failed, then alphabetical status."""
    return F.struct(
        _time_left(ts).alias("k_ts"),
        _status_rank(status).alias("k_rank"),
        status.alias("status"),
        ts.alias("ts"),
    )


def _latest_with_span(log: DataFrame) -> DataFrame:
    events = distinct_events(log)
    best = events.groupBy("run_id", "cu_id").agg(
        F.min(latest_sort_key(F.col("ts"), F.col("status"))).alias("best"),
        F.count(F.lit(1)).alias("attempts"),
        F.min("ts").alias("first_ts"),
    )
    return best.select(
        "run_id", "cu_id",
        F.col("best.status").alias("status"),
        F.col("best.ts").alias("last_ts"),
        "attempts",
        "first_ts",
    )


def latest_status_per_customer(log: DataFrame) -> DataFrame:
    """Each (run, customer): final status, its time and the number of distinct events."""
    return _latest_with_span(log).drop("first_ts")


def run_summary(log: DataFrame) -> DataFrame:
    """Per run: time span, customers touched and how many ended in each status.

    One pass over the log: the per-customer aggregate also keeps each pair's
    first and last time, and the run's span is the span of its pairs.
    """
    latest = _latest_with_span(log)
    return latest.groupBy("run_id").agg(
        F.min("first_ts").alias("first_ts"),
        F.max("last_ts").alias("last_ts"),
        F.count(F.lit(1)).alias("customers"),
        *[F.count(F.when(F.col("status") == s, 1)).alias(s) for s in STATUSES],
    )


def resend_candidates(log: DataFrame) -> DataFrame:
    """Per run, customer and recipient: failed at least once and never sent."""
    events = distinct_events(log)
    failed = F.col("status") == "failed"
    grouped = events.groupBy("run_id", "cu_id", "recipient").agg(
        F.count(F.when(failed, 1)).alias("failures"),
        F.max(F.when(failed, F.struct(F.col("ts"), F.col("status_code")))).alias("last"),
        F.max((F.col("status") == "sent").cast("int")).alias("was_sent"),
    )
    return grouped.where((F.col("failures") > 0) & (F.col("was_sent") == 0)).select(
        "run_id", "cu_id", "recipient", "failures",
        F.col("last.ts").alias("last_failed_ts"),
        F.col("last.status_code").alias("last_status_code"),
    )


def delivery_daily_counts(log: DataFrame) -> DataFrame:
    """Per log day and status: distinct events and distinct (run, customer) pairs."""
    events = distinct_events(log)
    return events.groupBy("log_day", "status").agg(
        F.count(F.lit(1)).alias("events"),
        F.countDistinct("run_id", "cu_id").alias("customers"),
    )


def first_line(text: Column) -> Column:
    """Text up to, not including, its first CR or LF."""
    return F.regexp_extract(text, r"^([^\r\n]*)", 1)


def delivery_failures(log: DataFrame) -> DataFrame:
    """Every distinct failed send with the first line of its error."""
    failed = distinct_events(log.where(F.col("status") == "failed"))
    return failed.select(
        "ts", "run_id", "cu_id", "recipient", "status_code", first_line(F.col("detail")).alias("error")
    )


def approx_distinct_recipients(log: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per run: approximate distinct recipients (HyperLogLog++) and exact customers.

    ``rsd`` 0.01 puts 5% at five standard errors.  The two are counted apart: side by
    side, Spark would keep a sketch for every customer of a run, not one for the run.
    """
    recipients = log.groupBy("run_id").agg(F.approx_count_distinct("recipient", rsd).alias("recipients"))
    customers = log.groupBy("run_id").agg(F.countDistinct("cu_id").alias("customers"))
    return recipients.unionByName(customers, allowMissingColumns=True).groupBy("run_id").agg(
        F.max("recipients").alias("recipients"), F.max("customers").alias("customers")
    )


def unreached_debtors(balances: DataFrame, log: DataFrame) -> DataFrame:
    """Debtor rows whose customer id has no successful delivery in the log.

    Adds the customer's last logged status and its time (the latest event
    over all runs, ties as in ``latest_status_per_customer``), or nulls when
    the customer was never tried.  The log is reduced to one row per customer
    id before it meets the debtors.
    """
    per_customer = log.groupBy("cu_id").agg(
        F.max((F.col("status") == "sent").cast("int")).alias("_was_sent"),
        F.min(latest_sort_key(F.col("ts"), F.col("status"))).alias("_last"),
    )
    joined = balances.join(per_customer, "cu_id", "left")
    return joined.where(F.coalesce(F.col("_was_sent"), F.lit(0)) == 0).select(
        *balances.columns,
        F.col("_last.status").alias("last_status"),
        F.col("_last.ts").alias("last_ts"),
    )


def run_to_run_changes(log: DataFrame, billing_run: DataFrame) -> DataFrame:
    """Each customer's final status in a run beside the previous run of the same channel.

    The previous run is the latest earlier run (by start time) of the same
    channel in which the customer appears; null for the first one.  Windows
    are per customer and channel, so a window holds one row per run only.
    """
    latest = latest_status_per_customer(log)
    runs = billing_run.select("run_id", "channel", "run_ts")
    placed = latest.join(runs, "run_id", "inner")
    earlier = Window.partitionBy("cu_id", "channel").orderBy("run_ts", "run_id")
    return placed.select(
        "run_id", "channel", "cu_id", "status",
        F.lag("run_id").over(earlier).alias("previous_run_id"),
        F.lag("status").over(earlier).alias("previous_status"),
    )


def failure_causes(history: DataFrame) -> DataFrame:
    """Why messages failed, how often, and how many of those customers were reached later in the same run.

    Entries that put recipient and customer before the error count under the error alone.
    Only the first line of an error matters.  Rows are counted by cause and run first, so
    that the most frequent cause is never one group.
    """
    rows = history.dropDuplicates()
    named = F.concat(F.lit(" for cu_id "), F.col("cu_id"), F.lit(": "))
    place = F.when(F.col("detail").startswith("Failed to send email to "), F.position(named, F.col("detail")))
    error = F.when(place > 0, F.substring(F.col("detail"), place + F.char_length(named), F.char_length("detail"))).otherwise(F.col("detail"))
    failed = rows.where(F.col("status") == "failed").withColumn("cause", F.regexp_extract(error, r"^[^\r\n]*", 0))
    sent = rows.where(F.col("status") == "sent").groupBy("run_id", "cu_id").agg(F.max("ts").alias("last_sent"))
    by_run = failed.join(sent, ["run_id", "cu_id"], "left").groupBy("cause", "run_id").agg(
        F.count("*").alias("n"), F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"),
        F.count(F.when(F.col("last_sent") > F.col("ts"), 1)).alias("reached"),
    )
    return by_run.groupBy("cause").agg(
        F.sum("n").alias("failures"), F.count("run_id").alias("runs"), F.min("first_ts").alias("first_ts"), F.max("last_ts").alias("last_ts"),
        F.sum("reached").alias("reached_later"),
    )


#: Over the table of the whole history, as the view ``history``.
FAILURE_CAUSES_SQL = r"""
WITH h AS (SELECT DISTINCT * FROM history),
f AS (SELECT *, CASE WHEN starts_with(detail, 'Failed to send email to ') AND contains(detail, ' for cu_id ' || cu_id || ': ')
                     THEN substr(detail, strpos(detail, ' for cu_id ' || cu_id || ': ') + length(' for cu_id ' || cu_id || ': ')) ELSE detail END AS error
      FROM h WHERE status = 'failed')
SELECT regexp_extract(error, '^[^\r\n]*') AS cause, count(*) AS failures, count(DISTINCT run_id) AS runs, min(ts) AS first_ts, max(ts) AS last_ts,
       count(*) FILTER (EXISTS (SELECT 1 FROM h WHERE h.status = 'sent' AND h.run_id = f.run_id AND h.cu_id = f.cu_id AND h.ts > f.ts)) AS reached_later
FROM f GROUP BY cause
"""


def format_log_line(log: DataFrame) -> DataFrame:
    """Each row as a legacy text line: ``time - LEVEL - detail`` (ms truncated)."""
    # As text, since date_format would shift times that the session's zone skips.
    written = F.col("ts").cast("string")
    time = F.concat(F.substring(written, 1, 19), F.lit(","), F.rpad(F.substring(written, 21, 3), 3, "0"))
    line = F.concat_ws(" - ", time, F.col("level"), F.col("detail"))
    return log.select("log_day", line.alias("line"))


def dedupe_delivery_log(spark, log_path: str, staging_path: str, before_day: str | None = None) -> None:
    """Rewrite, day by day, the log partitions that hold identical repeated rows.

    Only days with repeats are rewritten (dynamic partition overwrite replaces
    just the partitions present in the output); other days' files are not
    touched.  The de-duplicated days are staged first, at ``staging_path``
    (which must not exist yet), so the log is never read and overwritten by
    the same job.  Rows appended to a day while it is being rewritten would be
    lost, so run this when no run writes to the days it covers; ``before_day``
    (yyyyMMdd) limits it to days before that one.
    """
    from billrun import schemas

    log = spark.read.schema(schemas.DELIVERY_LOG).parquet(log_path)
    if before_day is not None:
        log = log.where(F.col("log_day") < before_day)
    cols = [f.name for f in schemas.DELIVERY_LOG.fields]
    repeated_days = (
        log.groupBy(*cols).count().where(F.col("count") > 1).select("log_day").distinct()
    )
    affected = log.join(repeated_days, "log_day", "left_semi").dropDuplicates()
    affected.select(*cols).write.partitionBy("log_day").parquet(staging_path)
    staged = spark.read.schema(schemas.DELIVERY_LOG).parquet(staging_path)
    (
        staged.select(*cols).write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("log_day").parquet(log_path)
    )


# Reference SQL (DuckDB dialect) for the log reports; the log is a view named
# delivery_log.
DELIVERY_DAILY_COUNTS_SQL = """
SELECT log_day, status, COUNT(*) AS events,
       COUNT(DISTINCT (run_id, cu_id)) AS customers
FROM (SELECT DISTINCT * FROM delivery_log) GROUP BY log_day, status
"""

DELIVERY_FAILURES_SQL = """
SELECT ts, run_id, cu_id, recipient, status_code,
       regexp_extract(detail, '^([^\r\n]*)', 1) AS error
FROM (SELECT DISTINCT * FROM delivery_log) WHERE status = 'failed'
"""

LATEST_STATUS_PER_CUSTOMER_SQL = """
WITH d AS (SELECT DISTINCT * FROM delivery_log),
r AS (
  SELECT run_id, cu_id, status, ts,
         row_number() OVER (PARTITION BY run_id, cu_id ORDER BY ts DESC,
           CASE status WHEN 'sent' THEN 0 WHEN 'failed' THEN 1 ELSE 2 END, status) AS rn,
         COUNT(*) OVER (PARTITION BY run_id, cu_id) AS attempts
  FROM d)
SELECT run_id, cu_id, status, ts AS last_ts, attempts FROM r WHERE rn = 1
"""

RUN_SUMMARY_SQL = f"""
WITH latest AS ({LATEST_STATUS_PER_CUSTOMER_SQL}),
span AS (SELECT run_id, MIN(ts) AS first_ts, MAX(ts) AS last_ts FROM delivery_log GROUP BY run_id)
SELECT s.run_id, s.first_ts, s.last_ts, COUNT(*) AS customers,
       COUNT(*) FILTER (WHERE status = 'sent') AS sent,
       COUNT(*) FILTER (WHERE status = 'failed') AS failed,
       COUNT(*) FILTER (WHERE status = 'missing_statement') AS missing_statement,
       COUNT(*) FILTER (WHERE status = 'no_email') AS no_email,
       COUNT(*) FILTER (WHERE status = 'invalid_header') AS invalid_header
FROM span s JOIN latest l ON s.run_id = l.run_id
GROUP BY s.run_id, s.first_ts, s.last_ts
"""

RESEND_CANDIDATES_SQL = """
WITH d AS (SELECT DISTINCT * FROM delivery_log),
g AS (
  SELECT run_id, cu_id, recipient,
         COUNT(*) FILTER (WHERE status = 'failed') AS failures,
         MAX(ts) FILTER (WHERE status = 'failed') AS last_failed_ts,
         BOOL_OR(status = 'sent') AS was_sent
  FROM d GROUP BY run_id, cu_id, recipient)
SELECT g.run_id, g.cu_id, g.recipient, g.failures, g.last_failed_ts,
       (SELECT MAX(status_code) FROM d
        WHERE d.status = 'failed' AND d.run_id = g.run_id AND d.cu_id = g.cu_id
          AND d.recipient IS NOT DISTINCT FROM g.recipient AND d.ts = g.last_failed_ts
       ) AS last_status_code
FROM g WHERE failures > 0 AND NOT was_sent
"""

FORMAT_LOG_LINE_SQL = """
SELECT log_day,
       strftime(ts, '%Y-%m-%d %H:%M:%S,%g')
       || ' - ' || level || ' - ' || detail AS line
FROM delivery_log
"""

DEDUPE_DELIVERY_LOG_SQL = "SELECT DISTINCT * FROM delivery_log"

RUN_TO_RUN_CHANGES_SQL = f"""
WITH latest AS ({LATEST_STATUS_PER_CUSTOMER_SQL}),
placed AS (
  SELECT l.run_id, r.channel, l.cu_id, l.status, r.run_ts
  FROM latest l JOIN billing_run r ON l.run_id = r.run_id)
SELECT run_id, channel, cu_id, status,
       lag(run_id) OVER (PARTITION BY cu_id, channel ORDER BY run_ts, run_id) AS previous_run_id,
       lag(status) OVER (PARTITION BY cu_id, channel ORDER BY run_ts, run_id) AS previous_status
FROM placed
"""

UNREACHED_DEBTORS_SQL = """
WITH debtors AS (
  SELECT ltrim(c.cu_id, ' ') AS cu_id, c.num, c.bill_name, c.greeting, c.email,
         CAST(SUM(i.inv_total) - SUM(i.inv_paid) AS DECIMAL(30,4)) AS balance_due
  FROM inv_head i JOIN bill_customer c ON i.inv_cu_id = c.cu_id
  WHERE i.inv_total > i.inv_paid AND c.p_grp_code = 'ECRE'
  GROUP BY c.cu_id, c.num, c.bill_name, c.greeting, c.email
  HAVING SUM(i.inv_total) - SUM(i.inv_paid) > 0),
last AS (
  SELECT cu_id, status AS last_status, ts AS last_ts FROM (
    SELECT cu_id, status, ts, row_number() OVER (PARTITION BY cu_id ORDER BY ts DESC,
             CASE status WHEN 'sent' THEN 0 WHEN 'failed' THEN 1 ELSE 2 END, status) AS rn
    FROM delivery_log) WHERE rn = 1)
SELECT d.*, l.last_status, l.last_ts
FROM debtors d LEFT JOIN last l ON d.cu_id = l.cu_id
WHERE d.cu_id NOT IN (SELECT cu_id FROM delivery_log WHERE status = 'sent')
"""
