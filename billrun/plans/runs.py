"""A monthly statement run as one Spark plan plus one dispatch action.

1. Debtors of the run's group, limited to ``max_customers`` in the channel's
   id order when a limit is set (the limit comes before every check, and a
   skipped customer is not replaced).
2. Recipient: the override address in test mode, else the stored email.
3. Pre-send status from the file index (no bytes read): no_email,
   missing_statement, invalid_header or ready.
4. Outcomes (or send journals) of earlier attempts that died before logging
   are recovered into the log; then candidates whose run, customer and
   recipient are logged as sent are dropped, so a re-run finishes a stopped
   run without resending.
5. The run's manifest (candidates with status and message id) is written once,
   so the limit and every later step see the same rows.
6. Ready rows get their statement bytes and their channel's payload and are
   appended to the outbox, partitioned by run, channel and attempt.
7. The outbox is dispatched (one eager action); pre-send statuses and
   outcomes become delivery-log events appended under the run's log day.
"""

from __future__ import annotations

import datetime as dt
import functools
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from billrun import schemas
from billrun.functions import ids
from billrun.operators import balances as B
from billrun.operators import delivery as D
from billrun.operators import matching as M
from billrun.operators import messages as MSG
from billrun.session import glob_exists, glob_paths, touch
from billrun.sources.statements import ContentReader, contents_from, statement_picks, with_content

#: Messages that Spark broadcasts to the statements: some 100 bytes each, 10 MB in all.
FEW = 50_000
RUN_RESULT_COLUMNS = ["run_id", "cu_id", "recipient", "status", "status_code", "message_id"]


@dataclass(frozen=True)
class RunSettings:
    """One row of the run schedule."""

    run_id: str
    run_ts: dt.datetime
    channel: str
    p_grp_code: str
    company: str
    sender: str
    reply_to: str | None = None
    recipient_override: str | None = None
    max_customers: int | None = None
    date_label: str | None = None

    @classmethod
    def load(cls, billing_run: DataFrame, run_id: str) -> "RunSettings":
        """Settings of one run; the schedule holds each run id once."""
        rows = billing_run.where(F.col("run_id") == run_id).limit(2).collect()
        if len(rows) != 1:
            raise ValueError(f"expected one schedule row for {run_id!r}, found {len(rows)}")
        return cls(**rows[0].asDict())

    @property
    def log_day(self) -> str:
        """The run's log day: its start time as yyyyMMdd, however long it runs."""
        return self.run_ts.strftime("%Y%m%d")

    @property
    def sorts_by_stored_id(self) -> bool:
        """The JSON and SMTP channels order by the padded id, the API channel by the trimmed one."""
        return self.channel in ("json", "mime")


@dataclass(frozen=True)
class RunStore:
    """Where a run writes: outbox, per-attempt tables and the delivery log."""

    folder: str
    outbox_path: str
    attempts_path: str
    log: D.DeliveryLog

    def attempt_folder(self, run_id: str, attempt: str) -> str:
        """Tables of one attempt of one run: manifest, outcomes, events."""
        return f"{self.attempts_path}/run_id={run_id}/attempt={attempt}"

    @classmethod
    def in_folder(cls, spark: SparkSession, folder: str, earlier_logs=()) -> "RunStore":
        folder = folder.rstrip("/")
        return cls(
            folder=folder,
            outbox_path=f"{folder}/outbox",
            attempts_path=f"{folder}/attempts",
            log=D.DeliveryLog(spark, f"{folder}/delivery_log", earlier_logs),
        )


def select_candidates(debtors: DataFrame, settings: RunSettings) -> DataFrame:
    """The run's debtors (from ``balances.debtor_balances`` for its group) with
    ``recipient`` and a stable ``message_id``."""
    if settings.max_customers is not None:
        key = F.col("stored_id") if settings.sorts_by_stored_id else F.col("cu_id")
        # rows tied on the id are ordered by their other key fields, so a re-run
        # picks the same rows at the cut
        ties = [F.col(c) for c in ("stored_id", "num", "bill_name", "greeting", "email")]
        debtors = B.top_n(debtors, int(settings.max_customers), key, *ties)
    if settings.recipient_override is not None:
        recipient = F.lit(settings.recipient_override)
    else:
        recipient = F.col("email")
    return debtors.withColumn("recipient", recipient).withColumn("message_id", message_id_for(settings)).withColumn(
        "run_id", F.lit(settings.run_id)
    )


def message_id_for(settings: RunSettings) -> Column:
    """The id of a run's message to a debtor row: the same whenever the run is tried."""
    debtor = [F.col(c) for c in ("stored_id", "num", "bill_name", "greeting", "email")]
    return ids.message_id(F.lit(settings.run_id), F.lit(settings.channel), *debtor)


def run_events(log: DataFrame, settings: RunSettings) -> DataFrame:
    """Log rows of one run, whatever day they were logged under."""
    return log.where(F.col("run_id") == settings.run_id)


def unreached_customers(log: DataFrame, settings: RunSettings) -> DataFrame:
    """``cu_id`` of the customers that a run tried and never reached."""
    reached = F.max(F.coalesce(F.col("status") == D.SENT, F.lit(False)))
    return run_events(log, settings).groupBy("cu_id").agg(reached.alias("reached")).where("not reached").select("cu_id")


def locate_statements(debtors: DataFrame, files: DataFrame) -> DataFrame:
    """Add ``file_name`` and the file found under it: ``statement_path`` and ``statement_time``, else null.

    One file is chosen for each name, from names, sizes and times only, so that its
    bytes can later be fetched by a direct join.
    """
    picks = statement_picks(files).select(
        "file_name",
        F.col("path").alias("statement_path"),
        F.col("modification_time").alias("statement_time"),
    )
    return M.with_file_name(debtors).join(picks, "file_name", "left")


def classify_candidates(candidates: DataFrame, files: DataFrame) -> DataFrame:
    """Candidates with their statement file and pre-send ``status``."""
    located = candidates if "statement_path" in candidates.columns else locate_statements(candidates, files)
    return located.withColumn("status", M.pre_send_status(F.col("recipient"), F.col("statement_path").isNotNull()))


def build_outboxes(ready: list[tuple[DataFrame, RunSettings]], contents: ContentReader) -> DataFrame:
    """Outbox rows of the ready candidates of several runs: bytes joined last, payload per channel.

    ``ready`` rows carry ``statement_path`` and ``statement_time`` from
    ``classify_candidates``.  Only those files' bytes are joined, once for all runs.
    """
    needed = ["run_id", "message_id", "cu_id", "recipient", "greeting", "balance_due", "file_name", "statement_path", "statement_time"]
    rows = functools.reduce(DataFrame.unionByName, [r.select(*needed) for r, _ in ready])
    of_run = [
        F.when(F.col("run_id") == run.run_id, F.struct(
            MSG.payload(run, F.col("recipient"), F.col("greeting"), F.col("balance_due"), F.col("content"), F.col("file_name"), F.col("cu_id"))
            .alias("payload"), F.lit(run.channel).alias("channel"),
        )) for _, run in ready
    ]
    built = with_content(rows, contents, "statement_path", "statement_time").withColumn("built", F.coalesce(*of_run))
    return built.select("message_id", "cu_id", "recipient", "built.payload", "run_id", "built.channel")


def build_outbox(ready: DataFrame, files: DataFrame, settings: RunSettings) -> DataFrame:
    """Outbox rows of one run, with the bytes from the statement listing."""
    return build_outboxes([(ready, settings)], contents_from(files))


OUTBOX_COLUMNS = [f.name for f in schemas.OUTBOX.fields]


def write_outbox(outbox: DataFrame, path: str, attempt: str) -> None:
    """Append an attempt's messages, partitioned by run, channel and attempt.

    Earlier attempts stay as they were; readers pick the attempt they want.
    """
    (
        outbox.select(*OUTBOX_COLUMNS).withColumn("attempt", F.lit(attempt))
        .write.mode("append")
        .partitionBy("run_id", "channel", "attempt")
        .parquet(path)
    )


def read_outbox(spark: SparkSession, path: str, run_id: str | None = None,
                attempt: str | None = None) -> DataFrame:
    """Outbox rows, optionally of one run and one attempt (partition-pruned)."""
    df = spark.read.schema(schemas.STORED_OUTBOX).parquet(path)
    if run_id is not None:
        df = df.where(F.col("run_id") == run_id)
    if attempt is not None:
        df = df.where(F.col("attempt") == attempt)
    return df.select(*OUTBOX_COLUMNS)


def events_to_log(events: DataFrame, log_day: str) -> DataFrame:
    """Delivery-log rows from run events (status, recipient, error, ...)."""
    return events.select(
        "ts",
        D.level_of(F.col("status")).alias("level"),
        "run_id", "message_id", "cu_id", "recipient", "status",
        F.col("status_code").cast("int").alias("status_code"),
        D.event_detail(F.col("status"), F.col("recipient"), F.col("cu_id"),
                       F.col("error"), F.col("expected_path")).alias("detail"),
        F.lit(log_day).alias("log_day"),
    )


def write_manifest(
    spark: SparkSession, debtors: DataFrame, files: DataFrame, settings: RunSettings, store: RunStore, attempt: str
) -> DataFrame:
    """Write and return a run's candidates with status and message id.

    ``debtors`` are the balances of the run's group (``balances.debtor_balances``).
    Outcomes of earlier attempts of the run that never reached the log are
    logged first, so their sends count as done.
    """
    run_days = spark.createDataFrame([(settings.run_id, settings.log_day)], "run_id string, log_day string")
    log_earlier_attempts(spark, store.log, store.attempt_folder(settings.run_id, "*"), run_days)
    candidates = classify_candidates(select_candidates(debtors, settings), files)
    remaining = D.skip_logged_successes(candidates, run_events(store.log.read(), settings))
    manifest_path = f"{store.attempt_folder(settings.run_id, attempt)}/manifest"
    remaining.write.parquet(manifest_path)
    return spark.read.parquet(manifest_path)


def write_outboxes(
    manifests: list[tuple[DataFrame, RunSettings]], contents: ContentReader, store: RunStore, attempt: str
) -> dict[str, tuple[DataFrame, DataFrame]]:
    """Write the outboxes of several runs in one pass; ``run_id -> (manifest, outbox)``, as read back."""
    ready = [(manifest.where(F.col("status") == M.READY), run) for manifest, run in manifests]
    write_outbox(build_outboxes(ready, contents), store.outbox_path, attempt)
    return {run.run_id: (m, read_outbox(m.sparkSession, store.outbox_path, run.run_id, attempt)) for m, run in manifests}


def prepare_run(
    spark: SparkSession,
    debtors: DataFrame,
    files: DataFrame,
    settings: RunSettings,
    store: RunStore,
    attempt: str,
    contents: ContentReader | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Write the run's manifest and outbox; return (manifest, outbox) as read back.

    ``contents`` reads the statements' bytes, by default from ``files``.
    """
    manifest = write_manifest(spark, debtors, files, settings, store, attempt)
    return write_outboxes([(manifest, settings)], contents or contents_from(files, FEW), store, attempt)[settings.run_id]


def prepare_runs(
    spark: SparkSession,
    customers: DataFrame,
    invoices: DataFrame,
    files: DataFrame,
    settings: list[RunSettings],
    store: RunStore,
    attempt: str,
) -> dict[str, tuple[DataFrame, DataFrame]]:
    """Prepare several runs from one pass over the invoices and one over the statements' bytes.

    Returns ``run_id -> (manifest, outbox)``.
    """
    manifests = []
    for n, group in enumerate(sorted({s.p_grp_code for s in settings})):
        runs = [run for run in settings if run.p_grp_code == group]
        debtors = B.debtor_balances(customers, invoices, group)
        if len(runs) > 1:
            path = f"{store.folder}/debtors/attempt={attempt}/group={n}"
            locate_statements(debtors, files).write.parquet(path)
            debtors = spark.read.parquet(path)
        manifests += [(write_manifest(spark, debtors, files, run, store, attempt), run) for run in runs]
    return write_outboxes(manifests, contents_from(files, FEW), store, attempt)


def statement_run(
    spark: SparkSession,
    customers: DataFrame,
    invoices: DataFrame,
    files: DataFrame,
    settings: RunSettings,
    store: RunStore,
    sender_factory: D.SenderFactory,
    concurrency: int = 4,
    attempt: str | None = None,
    among: DataFrame | None = None,
    expected_path: Column | None = None,
    contents: ContentReader | None = None,
    **pace,
) -> DataFrame:
    """Run one statement run end to end and return its events.

    Columns: ``run_id, cu_id, recipient, status, status_code, message_id``.
    The same events are appended to the delivery log.  ``among`` (``cu_id``)
    leaves all other customers out.  ``expected_path`` is where a customer's
    statement should lie, for the log; by default in the statement folder.
    ``contents`` reads the statements' bytes, by default from ``files``.
    ``pace`` goes to ``delivery.dispatch``: ``per_second``, ``wait`` and ``tries``.
    """
    attempt = attempt or dt.datetime.now().strftime("%Y%m%dT%H%M%S%f")
    debtors = B.debtor_balances(customers, invoices, settings.p_grp_code)
    if among is not None:
        debtors = debtors.join(among, "cu_id", "left_semi")
    manifest, outbox = prepare_run(spark, debtors, files, settings, store, attempt, contents)
    folder = store.attempt_folder(settings.run_id, attempt)
    outcomes = D.dispatch(outbox, sender_factory, concurrency, f"{folder}/outcomes", **pace)
    presend = manifest.where(F.col("status") != M.READY).select(
        F.localtimestamp().alias("ts"), "run_id", "message_id", "cu_id", "recipient", "status",
        F.lit(None).cast("int").alias("status_code"), F.lit(None).cast("string").alias("error"),
        (ids.statement_path(F.col("cu_id")) if expected_path is None else expected_path).alias("expected_path"),
    )
    sent = outcomes.select(
        "ts", "run_id", "message_id", "cu_id", "recipient", "status", "status_code",
        F.col("detail").alias("error"), F.lit(None).cast("string").alias("expected_path"),
    )
    events_path = f"{folder}/events"
    events_to_log(presend.unionByName(sent), settings.log_day).write.parquet(events_path)
    events = spark.read.schema(schemas.DELIVERY_LOG).parquet(events_path)
    store.log.append(events)
    mark_logged(spark, folder)
    return events


def run_log_days(billing_run: DataFrame) -> DataFrame:
    """run_id -> its log day (start time as yyyyMMdd), from the run schedule."""
    return billing_run.select("run_id", F.date_format("run_ts", "yyyyMMdd").alias("log_day"))


def outcome_log_rows(outcomes: DataFrame, log_days: DataFrame) -> DataFrame:
    """Delivery-log rows of dispatch outcomes.

    ``log_days`` maps run_id to its log day; a run missing from it logs under
    the day of the event itself.
    """
    joined = outcomes.join(log_days, "run_id", "left").withColumn(
        "log_day", F.coalesce(F.col("log_day"), F.date_format("ts", "yyyyMMdd"))
    )
    return joined.select(
        "ts",
        D.level_of(F.col("status")).alias("level"),
        "run_id", "message_id", "cu_id", "recipient", "status", "status_code",
        D.event_detail(F.col("status"), F.col("recipient"), F.col("cu_id"), F.col("detail"),
                       F.lit(None).cast("string")).alias("detail"),
        "log_day",
    )


#: Marks an attempt whose outcomes are all in the log.
LOGGED = "_logged"


def mark_logged(spark: SparkSession, attempt_folder: str) -> None:
    """Spare later attempts the reading of this one's outcomes."""
    touch(spark, f"{attempt_folder}/{LOGGED}")


def recorded_outcomes(spark: SparkSession, attempts: str | list[str]) -> DataFrame | None:
    """Outcomes recorded under the attempt folders matching the glob ``attempts`` (or listed there):
    committed outcome tables and the send journals of attempts that died while
    sending.  None when there are none.

    A committed table holds all that its journal does, so the journal's many small files
    are left alone then.
    """
    frames = []
    folders = glob_paths(spark, attempts) if isinstance(attempts, str) else attempts
    tables = [f"{a}/outcomes" for a in folders if glob_exists(spark, f"{a}/outcomes/*.parquet")]
    if tables:
        frames.append(spark.read.schema(schemas.OUTCOME).parquet(*tables))
    broken_off = [a for a in folders if not glob_exists(spark, f"{a}/outcomes/_SUCCESS")]
    journals = [f"{a}/_journal-outcomes" for a in broken_off if glob_exists(spark, f"{a}/_journal-outcomes/*/*.parquet")]
    if journals:
        frames.append(spark.read.schema(schemas.OUTCOME).option("recursiveFileLookup", "true").parquet(*journals))
    if not frames:
        return None
    return functools.reduce(DataFrame.unionByName, frames).dropDuplicates(["message_id", "ts"])


def log_earlier_attempts(spark: SparkSession, log: D.DeliveryLog, attempts: str, log_days: DataFrame) -> None:
    """Log what earlier attempts sent and did not log, and mark them.

    Only unmarked attempts are read, those that broke off: usually none.
    """
    marked = set(glob_paths(spark, f"{attempts}/{LOGGED}"))
    unmarked = [a for a in glob_paths(spark, attempts) if f"{a}/{LOGGED}" not in marked]
    found = recorded_outcomes(spark, unmarked) if unmarked else None
    if found is not None:
        log_unlogged(log, found, log_days)
        for folder in unmarked:
            mark_logged(spark, folder)


def runs_log(log: D.DeliveryLog, rows: DataFrame) -> DataFrame:
    """The delivery log's rows of the runs that ``rows`` belong to.

    The run ids are few (bounded by the run schedule), so they are looked up
    first; the scan can then skip parts of the log that hold none of them.  Log
    days play no part: a run that was moved to another day must still find
    what it sent before.
    """
    run_ids = [r.run_id for r in rows.select("run_id").distinct().collect()]
    return log.read().where(F.col("run_id").isin(run_ids) if run_ids else F.lit(False))


def log_unlogged(log: D.DeliveryLog, outcomes: DataFrame, log_days: DataFrame) -> None:
    """Append the outcomes the log does not hold yet (matched on message id and time).

    Safe to repeat: outcomes already logged are not appended again.
    """
    logged = runs_log(log, outcomes).select("message_id", "ts")
    missing = outcomes.join(logged, ["message_id", "ts"], "left_anti")
    if not missing.isEmpty():
        log.append(outcome_log_rows(missing, log_days))


def dispatch_and_log(
    outbox: DataFrame,
    store: RunStore,
    log_days: DataFrame,
    sender_factory: D.SenderFactory,
    concurrency: int,
    attempt: str | None = None,
    **pace,
) -> DataFrame:
    """Dispatch an outbox, skipping logged successes, and append the outcomes to the log.

    Outcomes and send journals of earlier dispatch attempts in the store that
    never reached the log are logged first.  Running it again on the same
    store hands over only what was not sent.  ``pace`` goes to ``delivery.dispatch``:
    ``per_second``, ``wait`` and ``tries``.
    """
    attempts = f"{store.attempts_path}/dispatch"
    log_earlier_attempts(outbox.sparkSession, store.log, f"{attempts}/attempt=*", log_days)
    attempt = attempt or dt.datetime.now().strftime("%Y%m%dT%H%M%S%f")
    logged = runs_log(store.log, outbox)
    outcomes = D.dispatch(outbox, sender_factory, concurrency,
                          f"{attempts}/attempt={attempt}/outcomes", log=logged, **pace)
    store.log.append(outcome_log_rows(outcomes, log_days))
    mark_logged(outbox.sparkSession, f"{attempts}/attempt={attempt}")
    return outcomes


def run_result(events: DataFrame) -> DataFrame:
    """The columns a run reports per candidate."""
    return events.select(*RUN_RESULT_COLUMNS)
