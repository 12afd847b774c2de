"""Dispatching the outbox and keeping the delivery log.

Sending is a side effect and Spark recomputes lost or reused partitions, so
dispatch is an *eager* function: it runs exactly one action that hands each
pending message to the sender and writes the outcomes, then returns a read of
what it wrote.  Messages already logged as sent for the same run, customer and
recipient are skipped before that action, so re-running a run never resends a
logged success.  Each task journals the outcomes of every batch it sends to a
shared folder, and a retried task takes them from there, so an executor loss
can resend at most the batch that was in flight: delivery is at least once,
and the message id goes with every message so a receiver can drop repeats.
"""

from __future__ import annotations

import datetime as dt
import heapq
import itertools
import re
from collections.abc import Callable, Iterator
from typing import Protocol

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from billrun import schemas
from billrun.session import check_no_speculation, conf_set, qualified_path, store_filesystem

SENT = "sent"
FAILED = "failed"
LOG_COLUMNS = [f.name for f in schemas.DELIVERY_LOG.fields]
#: What jobs return of an outcome.
REPORTED = [f.name for f in schemas.OUTCOME.fields if f.name not in ("ts", "attempt")]


#: The service asks its sender to slow down.
RATE_LIMITED = 429


class SendError(Exception):
    """A delivery the sender refused.

    ``status_code`` is the service's code, if any, and ``retry_after`` the seconds it asks
    to wait before the next message.
    """

    def __init__(self, message: str, status_code: int | None = None, retry_after: float | None = None):
        super().__init__(message)
        self.status_code = status_code
        self.retry_after = retry_after


class Sender(Protocol):
    """What dispatch needs from a mail client: one call per message."""

    def send(self, message: dict) -> int:
        """Deliver one outbox row; return the service's status code or raise."""

    def close(self) -> None:
        """Release the session or connection."""


SenderFactory = Callable[[], Sender]


class SimulatedSender:
    """A stand-in mail service for rehearsals: it delivers nothing.

    It accepts every message with status 202, with two exceptions for customers whose
    trimmed id is all digits.  Those divisible by ``reject_every`` are refused, with
    ``reject_code`` if there is one.  Of the others, those divisible by ``limit_every``
    are answered 429 ``limited_tries`` times before they are accepted.
    """

    _digits = re.compile(r"[0-9]+")

    def __init__(self, reject_every: int = 13, reject_code: int | None = None, limit_every: int | None = None, limited_tries: int = 2):
        self.reject_every, self.reject_code = reject_every, reject_code
        self.limit_every, self.limited_tries = limit_every, limited_tries
        self._limited: tuple[str | None, int] = (None, 0)

    def send(self, message: dict) -> int:
        cu_id = message.get("cu_id") or ""
        number = int(cu_id) if self._digits.fullmatch(cu_id) else None
        if number is not None and number % self.reject_every == 0:
            raise SendError(f"550 mailbox unavailable (simulated) for cu_id {cu_id}", self.reject_code)
        if number is not None and self.limit_every and number % self.limit_every == 0:
            last, times = self._limited
            times = times + 1 if last == message["message_id"] else 1
            self._limited = (message["message_id"], times)
            if times <= self.limited_tries:
                raise SendError(f"429 too many requests (simulated) for cu_id {cu_id}", RATE_LIMITED)
        return 202

    def close(self) -> None:
        pass


def logged_successes(log: DataFrame) -> DataFrame:
    """``run_id, cu_id, recipient`` of every logged success, once each."""
    return log.where(F.col("status") == SENT).select("run_id", "cu_id", "recipient").distinct()


def skip_logged_successes(rows: DataFrame, log: DataFrame) -> DataFrame:
    """Rows whose run, customer and recipient have no logged success."""
    return rows.join(logged_successes(log), ["run_id", "cu_id", "recipient"], "left_anti")


def read_journal(journal: str, partition: int) -> Iterator[dict]:
    """Outcomes that earlier attempts of this partition recorded, in ascending message id.

    Each partition journals into its own subfolder, so a task lists only its
    own files.  An attempt sends in order of message id, so its files are read
    one after another and never held together.
    """
    import pyarrow.parquet as pq
    from pyarrow import fs as pafs

    filesystem, base = store_filesystem(journal)
    folder = f"{base}/p{partition:05d}"
    info = filesystem.get_file_info(pafs.FileSelector(folder, allow_not_found=True))
    attempts: dict[str, list[str]] = {}
    for item in sorted(info, key=lambda i: i.base_name):
        if item.type == pafs.FileType.File and item.base_name.endswith(".parquet"):
            attempts.setdefault(item.base_name.partition("-")[0], []).append(item.path)

    def rows(paths: list[str]) -> Iterator[dict]:
        for path in paths:
            yield from pq.read_table(path, filesystem=filesystem).to_pylist()

    return heapq.merge(*map(rows, attempts.values()), key=lambda row: row["message_id"])


def write_journal(journal: str, partition: int, attempt: int, seq: int, batch) -> None:
    """Record one sent batch's outcomes, so a retried task does not send them again.

    ``attempt`` must differ between every try of the task, stage retries
    included (the task attempt id does).
    """
    import pyarrow as pa
    import pyarrow.parquet as pq

    filesystem, base = store_filesystem(journal)
    folder = f"{base}/p{partition:05d}"
    filesystem.create_dir(folder, recursive=True)
    name = f"{folder}/a{attempt:012d}-b{seq:07d}.parquet"
    pq.write_table(pa.Table.from_batches([batch]), name, filesystem=filesystem)


def _send_partition(sender_factory: SenderFactory, journal: str | None, per_second: float | None = None,
                    wait: float = 1.0, tries: int | None = 1):
    """The per-partition send loop run by ``mapInArrow``, on rows in order of message id.

    One client per partition.  With a journal, each batch's outcomes are
    recorded after it is sent, and a retried task takes recorded outcomes
    instead of sending those messages again; at most the one batch that was
    in flight when a task died can be sent twice.  The other arguments are
    those of ``dispatch``.
    """
    import time

    import pyarrow as pa

    gap = 1.0 / per_second if per_second else 0.0

    arrow_schema = pa.schema([
        ("message_id", pa.string()), ("run_id", pa.string()), ("channel", pa.string()),
        ("cu_id", pa.string()), ("recipient", pa.string()), ("status", pa.string()),
        ("status_code", pa.int32()), ("detail", pa.string()), ("ts", pa.timestamp("us")), ("attempt", pa.int32()),
    ])

    class Line:
        """One sender and the time from which it may hand over again."""

        def __init__(self):
            self.sender, self.free_at, self.last_ts = sender_factory(), 0.0, dt.datetime.min

        def attempts(self, row: dict) -> Iterator[dict]:
            """Hand a message over, again while the service only asks to slow down; one outcome each time."""
            for attempt in itertools.count(1):
                time.sleep(max(0.0, self.free_at - time.monotonic()))
                self.free_at, pause = time.monotonic() + gap, None
                try:
                    code, status, detail = self.sender.send(row), SENT, None
                except Exception as exc:  # one failed message must not stop the others
                    code, pause = getattr(exc, "status_code", None), getattr(exc, "retry_after", None)
                    status, detail = FAILED, f"{type(exc).__name__}: {exc}"
                    if pause is None and code == RATE_LIMITED:
                        pause = wait
                # Attempts are told apart by their times.
                self.last_ts = max(dt.datetime.now(), self.last_ts + dt.timedelta(microseconds=1))
                kept = {key: row[key] for key in ("message_id", "run_id", "channel", "cu_id", "recipient")}
                yield kept | {"status": status, "status_code": code, "detail": detail, "ts": self.last_ts, "attempt": attempt}
                if pause is None:
                    return
                self.free_at = max(self.free_at, time.monotonic() + pause)
                if attempt == tries:
                    return

    def run(batches: Iterator) -> Iterator:
        from pyspark import TaskContext

        ctx = TaskContext.get()
        partition = ctx.partitionId() if ctx else 0
        # unique over every try of the task, stage retries included
        attempt = ctx.taskAttemptId() if ctx else 0
        done = read_journal(journal, partition) if journal else iter(())
        prior, last = next(done, None), None
        line = None
        try:
            for seq, batch in enumerate(batches):
                out, fresh = [], False
                for row in batch.to_pylist():
                    if row["message_id"] == last:
                        continue  # the same message listed twice is handed over once
                    last, recorded = row["message_id"], {}
                    while prior is not None and prior["message_id"] <= last:
                        if prior["message_id"] == last:
                            recorded.setdefault(prior.get("attempt"), prior)
                        prior = next(done, None)
                    if recorded:
                        out.extend(recorded.values())
                        continue
                    line = line or Line()
                    fresh = True
                    out.extend(line.attempts(row))
                result = pa.RecordBatch.from_pylist(out, schema=arrow_schema)
                if journal and fresh:
                    write_journal(journal, partition, attempt, seq, result)
                yield result
        finally:
            if line is not None:
                line.sender.close()

    return run


def dispatch(
    outbox: DataFrame,
    sender_factory: SenderFactory,
    concurrency: int,
    outcome_path: str,
    log: DataFrame | None = None,
    batch_rows: int = 64,
    journal: str | None = None,
    per_second: float | None = None,
    wait: float = 1.0,
    tries: int | None = 1,
) -> DataFrame:
    """Hand each pending outbox message to the sender once and record the outcome.

    ``concurrency`` is the number of partitions, hence of concurrent senders
    and clients (one per partition).  Rows already sent according to ``log``
    are skipped.  Outcomes are written to ``outcome_path``, which must not
    exist yet, in one action and read back; the result never triggers another
    send.  ``status_code`` is the service's code, for failures too, and null if
    it gave none; a failure's error text is in ``detail``.  ``journal`` is a shared folder where each sent batch is recorded,
    so a task retried after an executor loss does not resend what its
    earlier attempt sent; by default it sits beside ``outcome_path`` under a
    name starting with ``_`` and holding no ``=``, which Spark's file listing
    skips.

    ``per_second`` caps each sender's rate, so the whole dispatch sends at most
    ``concurrency * per_second`` messages a second.  A sender whose service answers
    429, or names a time to wait, hands over nothing for that time or ``wait``
    seconds.  Such a message is then tried again, up to ``tries`` times in all, or
    until another answer if that is None.  Every attempt has an outcome of its own,
    numbered by ``attempt``.
    """
    spark = outbox.sparkSession
    check_no_speculation(spark)
    pending = outbox if log is None else skip_logged_successes(outbox, log)
    pending = pending.select("message_id", "run_id", "channel", "cu_id", "recipient", "payload")
    if journal is None:
        parent, _, name = outcome_path.rstrip("/").rpartition("/")
        journal = f"{parent}/_journal-{name.replace('=', '-')}"
    # With its scheme: a bare path would mean each worker's own disk.
    journal = qualified_path(outbox.sparkSession, journal)
    # hash partitioning on the id puts every copy of a message in one task,
    # where repeats, next to each other once sorted, are dropped before sending
    outcomes = pending.repartition(max(1, int(concurrency)), "message_id").sortWithinPartitions("message_id").mapInArrow(
        _send_partition(sender_factory, journal, per_second, wait, tries), schemas.OUTCOME
    )
    with conf_set(spark, "spark.sql.execution.arrow.maxRecordsPerBatch", str(batch_rows)):
        outcomes.write.parquet(outcome_path)
    return spark.read.schema(schemas.OUTCOME).parquet(outcome_path)


def level_of(status: Column) -> Column:
    """INFO for sent, ERROR for failed, WARNING for every pre-send status."""
    return (
        F.when(status == SENT, F.lit("INFO"))
        .when(status == FAILED, F.lit("ERROR"))
        .otherwise(F.lit("WARNING"))
    )


# Event wordings of the delivery log, the same as the legacy text logs use, so
# log lines rendered from new events parse back with the text-log parser.
DETAIL_SENT = "Email sent to {recipient} for cu_id {cu_id}"
DETAIL_FAILED = "Failed to send email to {recipient} for cu_id {cu_id}: {error}"
DETAIL_MISSING = "PDF not found for cu_id {cu_id}: {path}"
DETAIL_NO_EMAIL = "No email address for cu_id {cu_id}"
DETAIL_INVALID_HEADER = "CR or LF in a header value"


def event_detail(status: Column, recipient: Column, cu_id: Column, error: Column,
                 expected_path: Column) -> Column:
    """Free-text detail of a log event, in the wordings above."""
    from billrun.functions.render import render

    values = {
        "recipient": F.coalesce(recipient, F.lit("")),
        "cu_id": F.coalesce(cu_id, F.lit("")),
        "error": F.coalesce(error, F.lit("unknown error")),
        "path": F.coalesce(expected_path, F.lit("")),
    }
    return (
        F.when(status == SENT, render(DETAIL_SENT, values))
        .when(status == FAILED, render(DETAIL_FAILED, values))
        .when(status == "missing_statement", render(DETAIL_MISSING, values))
        .when(status == "no_email", render(DETAIL_NO_EMAIL, values))
        .when(status == "invalid_header", F.lit(DETAIL_INVALID_HEADER))
        .otherwise(status)
    )


class DeliveryLog:
    """The append-only delivery log, partitioned by ``log_day``.

    ``path`` is where new events are appended.  ``earlier`` names read-only
    log tables written before this store existed (for example a log kept by
    another system); reads see their rows followed by the appended ones.
    """

    def __init__(self, spark: SparkSession, path: str, earlier: list[str] | tuple = ()):
        self.spark = spark
        self.path = path
        self.earlier = list(earlier)

    def _exists(self, path: str) -> bool:
        jvm = self.spark.sparkContext._jvm
        p = jvm.org.apache.hadoop.fs.Path(path)
        return p.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).exists(p)

    def read(self) -> DataFrame:
        parts = [self.spark.read.schema(schemas.DELIVERY_LOG).parquet(p) for p in self.earlier]
        if self._exists(self.path):
            parts.append(self.spark.read.schema(schemas.DELIVERY_LOG).parquet(self.path))
        if not parts:
            return self.spark.createDataFrame([], schemas.DELIVERY_LOG)
        out = parts[0]
        for part in parts[1:]:
            out = out.unionByName(part)
        return out.select(*LOG_COLUMNS)

    def append(self, rows: DataFrame) -> None:
        """Append events; existing rows and days are never rewritten."""
        rows.select(*LOG_COLUMNS).write.mode("append").partitionBy("log_day").parquet(self.path)
