"""Jobs over a billing store folder, one function per report or run.

Each job takes a Spark session and the folder holding the billing tables
(``bill_customer``, ``inv_head``, ``statement_file``, ``billing_run``,
``delivery_log``, ``mail_log_text``) and returns a DataFrame.  Jobs that write
tables (outbox, outcomes, log appends) put them in a fresh folder under the
cluster's shared folder, so every call starts from the store as it is.
"""

from __future__ import annotations

import functools
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from billrun import schemas
from billrun.functions import ids, money
from billrun.functions import render as R
from billrun.functions import mime
from billrun.functions.encoding import base64_flat, base64_mime, base64_urlsafe
from billrun.operators import audit as A
from billrun.operators import balances as B
from billrun.operators import delivery as D
from billrun.operators import disputes as DP
from billrun.operators import matching as M
from billrun.operators import log_reports as L
from billrun.operators import messages as MSG
from billrun.operators import text_log as TL
from billrun.operators import validation as V
from billrun.operators.ordering import with_position
from billrun.plans import runs as RUNS
from billrun.plans.failover import failover_run
from billrun.session import glob_exists, new_work_folder
from billrun.sources import statements as S
from billrun.sources.statements import statement_content, statement_index
from billrun.sources.tables import BillingTables, read_table, table_path

GROUP = B.DEFAULT_GROUP
TEST_ADDRESS = "billing-test@example.com"
KEYS = B.KEYS


def _tables(spark: SparkSession, folder: str) -> BillingTables:
    return BillingTables.load(spark, folder)


def _debtors(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    return B.debtor_balances(t.bill_customer, t.inv_head, GROUP)


def _balances(spark: SparkSession, folder: str) -> DataFrame:
    return _debtors(spark, folder).drop("stored_id")


# ---------------------------------------------------------------- balances


def balance_due(spark: SparkSession, folder: str) -> DataFrame:
    """Who owes how much in group ECRE, over open invoices."""
    return _balances(spark, folder)


def agg_customer_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Billed and paid sums of open invoices per ECRE customer key, id as stored."""
    t = _tables(spark, folder)
    return B.agg_customer_totals(t.bill_customer, t.inv_head, GROUP)


def agg_balance_due(spark: SparkSession, folder: str) -> DataFrame:
    """Billed minus paid over all invoices per ECRE customer key, before any open filter."""
    t = _tables(spark, folder)
    return B.agg_balance_due(t.bill_customer, t.inv_head, GROUP)


def having_positive_balance(spark: SparkSession, folder: str) -> DataFrame:
    """The rows of agg_balance_due that owe money."""
    return B.having_positive_balance(agg_balance_due(spark, folder))


def filter_open_invoices(spark: SparkSession, folder: str) -> DataFrame:
    """Invoices not fully paid (billed above paid; nulls drop)."""
    return B.filter_open_invoices(read_table(spark, folder, "inv_head"))


def filter_customer_group(spark: SparkSession, folder: str) -> DataFrame:
    """Customers of group ECRE, compared exactly."""
    return B.filter_customer_group(read_table(spark, folder, "bill_customer"), GROUP)


def project_customer_fields(spark: SparkSession, folder: str) -> DataFrame:
    """The customer fields a statement needs, id's leading padding removed."""
    return B.project_customer_fields(read_table(spark, folder, "bill_customer"))


def join_invoice_customer(spark: SparkSession, folder: str) -> DataFrame:
    """Every invoice paired with every customer row of exactly its stored id."""
    t = _tables(spark, folder)
    return B.join_invoice_customer(t.inv_head, t.bill_customer)


def override_recipient(spark: SparkSession, folder: str) -> DataFrame:
    """Test mode: every debtor's address replaced by the test address."""
    return B.override_recipient(_balances(spark, folder), TEST_ADDRESS)


def trim_customer_id(spark: SparkSession, folder: str) -> DataFrame:
    """Stored ids beside their trimmed form."""
    cust = read_table(spark, folder, "bill_customer")
    return cust.select(
        F.col("cu_id").alias("stored_id"), ids.trim_customer_id(F.col("cu_id")).alias("cu_id")
    )


def sort_by_trimmed_id(spark: SparkSession, folder: str) -> DataFrame:
    """Debtors with their 1-based place in trimmed-id text order."""
    return with_position(_balances(spark, folder), [F.col("cu_id")])


def sort_by_stored_id(spark: SparkSession, folder: str) -> DataFrame:
    """Debtors with their 1-based place in stored (padded) id order."""
    placed = with_position(_debtors(spark, folder), [F.col("stored_id")])
    return placed.select(*KEYS, "balance_due", "pos")


def balance_aging(spark: SparkSession, folder: str) -> DataFrame:
    """Debtors' open balances by invoice age, as of the February raw run's start date."""
    t = _tables(spark, folder)
    run = RUNS.RunSettings.load(t.billing_run, "run-202702-raw")
    return B.balance_aging(t.bill_customer, t.inv_head, run.run_ts.date(), GROUP)


def top_n_customers(spark: SparkSession, folder: str) -> DataFrame:
    """The first three debtors in trimmed-id text order (not the largest balances)."""
    return B.top_n(_balances(spark, folder), 3, F.col("cu_id"))


# ------------------------------------------------------------ formatting


def statement_path(spark: SparkSession, folder: str) -> DataFrame:
    """Each customer's expected statement file name and path."""
    cust = read_table(spark, folder, "bill_customer")
    cu = ids.trim_customer_id(F.col("cu_id"))
    return cust.select(
        cu.alias("cu_id"),
        ids.statement_file_name(cu).alias("file_name"),
        ids.statement_path(cu).alias("path"),
    )


def attachment_name(spark: SparkSession, folder: str) -> DataFrame:
    """Each customer's attachment name on the file and JSON channels."""
    cust = read_table(spark, folder, "bill_customer")
    cu = ids.trim_customer_id(F.col("cu_id"))
    return cust.select(
        cu.alias("cu_id"),
        ids.statement_file_name(cu).alias("file_attachment_name"),
        ids.renamed_attachment_name(cu).alias("renamed_attachment_name"),
    )


def format_money_2dp(spark: SparkSession, folder: str) -> DataFrame:
    """Debtors' balances printed as money at two decimals, half to even."""
    return _balances(spark, folder).withColumn("money", money.format_money_2dp(F.col("balance_due")))


def format_money_raw(spark: SparkSession, folder: str) -> DataFrame:
    """Debtors' balances printed at four decimals."""
    return _balances(spark, folder).withColumn(
        "balance_text", money.format_money_raw(F.col("balance_due"))
    )


def _run_row(spark: SparkSession, folder: str, run_id: str) -> RUNS.RunSettings:
    return RUNS.RunSettings.load(read_table(spark, folder, "billing_run"), run_id)


def render_subject(spark: SparkSession, folder: str) -> DataFrame:
    """Each channel's subject line per debtor."""
    run = _run_row(spark, folder, "run-202702-json")
    company, label = F.lit(run.company), F.lit(run.date_label)
    bal = F.col("balance_due")
    return _balances(spark, folder).select(
        *KEYS,
        "balance_due",
        R.subject_raw(company).alias("subject_raw"),
        R.subject_mime(company).alias("subject_mime"),
        R.subject_json(bal, company, label).alias("subject_json"),
    )


def render_text_body(spark: SparkSession, folder: str) -> DataFrame:
    """The two plain-text bodies per debtor (raw and mime channels)."""
    run = _run_row(spark, folder, "run-202702-raw")
    g, bal = F.col("greeting"), F.col("balance_due")
    return _balances(spark, folder).select(
        *KEYS,
        "balance_due",
        R.body_raw(g, bal).alias("body_raw"),
        R.body_mime(g, bal, F.lit(run.company)).alias("body_mime"),
    )


def render_html_body(spark: SparkSession, folder: str) -> DataFrame:
    """The HTML body per debtor, greeting escaped."""
    run = _run_row(spark, folder, "run-202702-json")
    return _balances(spark, folder).select(
        *KEYS,
        "balance_due",
        R.body_html(F.col("greeting"), F.col("balance_due"), F.lit(run.company)).alias("body_html"),
    )


# ------------------------------------------------------ statement matching


def _index(spark: SparkSession, folder: str) -> DataFrame:
    return statement_index(read_table(spark, folder, "statement_file"))


def scan_statement_index(spark: SparkSession, folder: str) -> DataFrame:
    """Usable statement files by name, path and size; contents are never read."""
    return _index(spark, folder)


def scan_statement_content(spark: SparkSession, folder: str) -> DataFrame:
    """Usable statement files with their bytes."""
    return statement_content(read_table(spark, folder, "statement_file"))


def filter_deliverable(spark: SparkSession, folder: str) -> DataFrame:
    """Debtors with an address and a positive balance."""
    return M.filter_deliverable(_balances(spark, folder))


def semi_join_has_statement(spark: SparkSession, folder: str) -> DataFrame:
    """Debtors whose statement file exists."""
    return M.semi_join_has_statement(_balances(spark, folder), _index(spark, folder))


def anti_join_missing_statement(spark: SparkSession, folder: str) -> DataFrame:
    """Debtors whose statement file is missing, with the expected path."""
    return M.anti_join_missing_statement(_balances(spark, folder), _index(spark, folder))


def join_statement_content(spark: SparkSession, folder: str) -> DataFrame:
    """Debtors with their statement's name and bytes."""
    files = read_table(spark, folder, "statement_file")
    return M.join_statement_content(_balances(spark, folder), files)


def classify_recipients(spark: SparkSession, folder: str) -> DataFrame:
    """Every ECRE debtor with its pre-send status."""
    return M.classify_recipients(_balances(spark, folder), _index(spark, folder))


def invalid_header_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Debtors whose address holds CR or LF (and who have a statement)."""
    classified = classify_recipients(spark, folder)
    return classified.where(F.col("status") == M.INVALID_HEADER).select(*KEYS, "balance_due")


def run_readiness_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Rows, customers and balance per pre-send status."""
    return M.run_readiness_summary(classify_recipients(spark, folder))


def unclaimed_statements(spark: SparkSession, folder: str) -> DataFrame:
    """Statement files no current debtor's message would use."""
    files = read_table(spark, folder, "statement_file")
    return M.unclaimed_statements(files, _balances(spark, folder))


# ------------------------------------------------------------------ runs

SENDERS = 4


def run_store(spark: SparkSession, folder: str, label: str) -> RUNS.RunStore:
    """A fresh run store for a job, layered over the folder's delivery log."""
    return RUNS.RunStore.in_folder(
        spark, new_work_folder(spark, label), earlier_logs=[table_path(folder, "delivery_log")]
    )


def statement_run(
    spark: SparkSession, folder: str, run_id: str, store: str | None = None, concurrency: int = SENDERS
) -> DataFrame:
    """Any scheduled run end to end with the stand-in sender.

    ``store`` names the folder holding the run's outbox, attempts and log
    appends; a later call with the same ``store`` finishes the run without
    resending.  Without it, a fresh folder is used.
    """
    t = _tables(spark, folder)
    settings = RUNS.RunSettings.load(t.billing_run, run_id)
    events = RUNS.statement_run(
        spark, t.bill_customer, t.inv_head, t.statement_file, settings,
        _store(spark, folder, run_id, store), D.SimulatedSender, int(concurrency),
    )
    return RUNS.run_result(events)


def _statement_run(spark: SparkSession, folder: str, run_id: str) -> DataFrame:
    return statement_run(spark, folder, run_id)


def statement_run_raw(spark: SparkSession, folder: str) -> DataFrame:
    """The February run on the API (raw) channel, with a stand-in sender."""
    return _statement_run(spark, folder, "run-202702-raw")


def statement_run_json(spark: SparkSession, folder: str) -> DataFrame:
    """The February run on the JSON channel, with a stand-in sender."""
    return _statement_run(spark, folder, "run-202702-json")


def statement_run_mime(spark: SparkSession, folder: str) -> DataFrame:
    """The February run on the SMTP (mime) channel, with a stand-in sender."""
    return _statement_run(spark, folder, "run-202702-mime")


def statement_run_resume(spark: SparkSession, folder: str) -> DataFrame:
    """Finish the stopped January run without resending its logged successes."""
    return _statement_run(spark, folder, "run-202701-raw")


def statement_run_catch_up(spark: SparkSession, folder: str, store: str | None = None, concurrency: int = SENDERS) -> DataFrame:
    """January's own statement for customers whom the January run tried and never reached.

    By now the statement folder holds February's files, so the files come from January's
    month folder.  Customers who no longer owe anything are left alone.  A later call
    with the same ``store`` skips the customers that this one reached.
    """
    month, attempt = "202701", f"catch-up-{uuid.uuid4().hex[:12]}"
    t = _tables(spark, folder)
    settings = RUNS.RunSettings.load(t.billing_run, "run-202701-raw")
    run_folder = _store(spark, folder, "catch-up", store)
    files = DP.month_statements(read_table(spark, folder, "monthly_statement"), month)
    events = RUNS.statement_run(
        spark, t.bill_customer, t.inv_head, files, settings, run_folder, D.SimulatedSender, int(concurrency), attempt,
        among=RUNS.unreached_customers(run_folder.log.read(), settings), expected_path=DP.month_file(month, F.col("cu_id")),
    )
    manifest = spark.read.parquet(f"{run_folder.attempt_folder(settings.run_id, attempt)}/manifest")
    found = manifest.select("message_id", F.col("statement_path").alias("path"))
    return events.join(found, "message_id").select("run_id", "cu_id", "recipient", "path", "status", "status_code", "message_id")


def statement_run_trial(spark: SparkSession, folder: str) -> DataFrame:
    """The February trial: first three debtors, every message to the test address."""
    return _statement_run(spark, folder, "run-202702-trial")


def sink_delivery_log(spark: SparkSession, folder: str, concurrency: int = SENDERS) -> DataFrame:
    """The log rows the February raw run appends (existing rows untouched)."""
    t = _tables(spark, folder)
    settings = RUNS.RunSettings.load(t.billing_run, "run-202702-raw")
    return RUNS.statement_run(
        spark, t.bill_customer, t.inv_head, t.statement_file, settings,
        run_store(spark, folder, "run-202702-raw"), D.SimulatedSender, int(concurrency),
    )


FEBRUARY_RUNS = ("run-202702-raw", "run-202702-json", "run-202702-mime")


def build_outboxes(spark: SparkSession, folder: str, run_ids, store: RUNS.RunStore) -> DataFrame:
    """Prepare the given runs in ``store`` and return their outbox rows."""
    t = _tables(spark, folder)
    settings = [RUNS.RunSettings.load(t.billing_run, run_id) for run_id in run_ids]
    attempt = f"outbox-{uuid.uuid4().hex[:12]}"
    RUNS.prepare_runs(spark, t.bill_customer, t.inv_head, t.statement_file, settings, store, attempt)
    return RUNS.read_outbox(spark, store.outbox_path, attempt=attempt)


def outbox(spark: SparkSession, folder: str, run_id: str) -> DataFrame:
    """Outbox rows of any scheduled run, built in a fresh store."""
    return build_outboxes(spark, folder, [run_id], run_store(spark, folder, f"outbox-{run_id}"))


def build_outbox_raw(spark: SparkSession, folder: str) -> DataFrame:
    """Outbox of the February raw run: URL-safe MIME in a JSON body."""
    return build_outboxes(spark, folder, ["run-202702-raw"], run_store(spark, folder, "outbox-raw"))


def build_outbox_json(spark: SparkSession, folder: str) -> DataFrame:
    """Outbox of the February JSON run: HTML request bodies."""
    return build_outboxes(spark, folder, ["run-202702-json"], run_store(spark, folder, "outbox-json"))


def build_outbox_mime(spark: SparkSession, folder: str) -> DataFrame:
    """Outbox of the February mime run: MIME text."""
    return build_outboxes(spark, folder, ["run-202702-mime"], run_store(spark, folder, "outbox-mime"))


def _dispatch_runs(
    spark: SparkSession, folder: str, run_ids, store: RUNS.RunStore, concurrency: int, sender: D.SenderFactory = D.SimulatedSender, **pace
) -> DataFrame:
    outbox = build_outboxes(spark, folder, run_ids, store)
    log_days = RUNS.run_log_days(read_table(spark, folder, "billing_run"))
    return RUNS.dispatch_and_log(outbox, store, log_days, sender, int(concurrency), **pace)


def dispatch_outcomes(spark: SparkSession, folder: str, concurrency: int = SENDERS) -> DataFrame:
    """Dispatch the three February outboxes once each through the stand-in sender."""
    return _dispatch_runs(spark, folder, FEBRUARY_RUNS, run_store(spark, folder, "dispatch"), concurrency).select(*D.REPORTED)


def sink_smtp(spark: SparkSession, folder: str, concurrency: int = SENDERS) -> DataFrame:
    """Dispatch the mime outbox, one session per worker, with the stand-in sender."""
    return _dispatch_runs(spark, folder, ["run-202702-mime"], run_store(spark, folder, "sink-mime"), concurrency).select(*D.REPORTED)


def sink_mail_api_raw(spark: SparkSession, folder: str, concurrency: int = SENDERS) -> DataFrame:
    """Dispatch the raw outbox with the stand-in sender."""
    return _dispatch_runs(spark, folder, ["run-202702-raw"], run_store(spark, folder, "sink-raw"), concurrency).select(*D.REPORTED)


def sink_mail_api_json(spark: SparkSession, folder: str, concurrency: int = SENDERS) -> DataFrame:
    """Dispatch the JSON outbox with the stand-in sender."""
    return _dispatch_runs(spark, folder, ["run-202702-json"], run_store(spark, folder, "sink-json"), concurrency).select(*D.REPORTED)


def _store(spark: SparkSession, folder: str, label: str, store: str | None) -> RUNS.RunStore:
    """The named store, or a fresh one, over the folder's delivery log."""
    if store is None:
        return run_store(spark, folder, label)
    return RUNS.RunStore.in_folder(spark, store, earlier_logs=[table_path(folder, "delivery_log")])


def statement_run_throttled(
    spark: SparkSession, folder: str, store: str | None = None, concurrency: int = SENDERS, wait: float = 0.01
) -> DataFrame:
    """The February JSON run through a service that limits its rate; one row for each attempt.

    A sender that is told to slow down hands over nothing for ``wait`` seconds (short
    here, for a stand-in service) and then tries the same message again.  A later call
    with the same ``store`` skips what was sent.
    """
    sender = functools.partial(D.SimulatedSender, reject_code=550, limit_every=11)
    outcomes = _dispatch_runs(
        spark, folder, ["run-202702-json"], _store(spark, folder, "throttled", store), concurrency, sender, wait=float(wait), tries=None
    )
    return outcomes.select("run_id", "message_id", "cu_id", "recipient", "attempt", "status", "status_code")


def statement_run_failover(spark: SparkSession, folder: str, store: str | None = None, concurrency: int = SENDERS) -> DataFrame:
    """February's statements over the raw channel, then JSON, then mime, until one delivers.

    A later call with the same ``store`` leaves out whom any channel reached.
    """
    t = _tables(spark, folder)
    runs = [RUNS.RunSettings.load(t.billing_run, run_id) for run_id in FEBRUARY_RUNS]
    senders = [functools.partial(D.SimulatedSender, reject_every=n) for n in (3, 5, 2)]
    return failover_run(
        spark, t.bill_customer, t.inv_head, t.statement_file, list(zip(runs, senders)), _store(spark, folder, "failover", store), int(concurrency)
    )


# --------------------------------------------------------------- messages


def _ready_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Ready debtors (no override) with recipient and file name."""
    return M.ready_rows(_balances(spark, folder), _index(spark, folder)).withColumn("recipient", F.col("email"))


def _ready(spark: SparkSession, folder: str) -> DataFrame:
    """Ready debtors with their statement bytes too."""
    return S.attach_statements(_ready_rows(spark, folder), read_table(spark, folder, "statement_file"))


def build_envelope(spark: SparkSession, folder: str) -> DataFrame:
    """Envelope of each ready JSON-run message."""
    run = _run_row(spark, folder, "run-202702-json")
    return _ready_rows(spark, folder).select(
        *KEYS, MSG.envelope(run, F.col("recipient"), F.col("balance_due")).alias("envelope")
    )


def build_attachment(spark: SparkSession, folder: str) -> DataFrame:
    """Attachment list of each ready JSON-run message."""
    return _ready(spark, folder).select(
        *KEYS, MSG.attachments(F.col("content"), F.col("cu_id")).alias("attachments")
    )


def build_message_table(spark: SparkSession, folder: str) -> DataFrame:
    """Structured JSON-channel messages before serialising."""
    run = _run_row(spark, folder, "run-202702-json")
    return _ready(spark, folder).select(
        "cu_id",
        MSG.envelope(run, F.col("recipient"), F.col("balance_due")).alias("envelope"),
        MSG.html_body(run, F.col("greeting"), F.col("balance_due")).alias("body"),
        F.lit(MSG.HTML).alias("body_type"),
        MSG.attachments(F.col("content"), F.col("cu_id")).alias("attachments"),
    )


def build_json_payload(spark: SparkSession, folder: str) -> DataFrame:
    """JSON request body of each ready JSON-run message."""
    run = _run_row(spark, folder, "run-202702-json")
    return _ready(spark, folder).select(
        *KEYS,
        MSG.payload(run, F.col("recipient"), F.col("greeting"), F.col("balance_due"),
                    F.col("content"), F.col("file_name"), F.col("cu_id")).alias("payload"),
    )


def build_mime_message(spark: SparkSession, folder: str) -> DataFrame:
    """MIME message of each ready raw-run message."""
    run = _run_row(spark, folder, "run-202702-raw")
    return _ready(spark, folder).select(
        *KEYS,
        MSG.raw_message(run, F.col("recipient"), F.col("greeting"), F.col("balance_due"),
                        F.col("content"), F.col("file_name")).alias("message"),
    )


def build_raw_payload(spark: SparkSession, folder: str) -> DataFrame:
    """Raw API request body of each ready raw-run message."""
    run = _run_row(spark, folder, "run-202702-raw")
    return _ready(spark, folder).select(
        *KEYS,
        MSG.payload(run, F.col("recipient"), F.col("greeting"), F.col("balance_due"),
                    F.col("content"), F.col("file_name"), F.col("cu_id")).alias("payload"),
    )


SMOKE_RECIPIENT = "billing-test@example.com"
SMOKE_SUBJECT = "Test Invoice"


def build_mime_text(spark: SparkSession, folder: str) -> DataFrame:
    """A text-only smoke message per scheduled run: no attachment."""
    runs = read_table(spark, folder, "billing_run")
    return runs.select(
        "run_id",
        mime.mime_text(
            F.col("sender"), F.lit(SMOKE_RECIPIENT), F.lit(SMOKE_SUBJECT),
            F.concat(F.lit("Test message for "), F.col("run_id")),
        ).alias("message"),
    )


def assign_message_id(spark: SparkSession, folder: str) -> DataFrame:
    """Stable message ids for every debtor row of each February run."""
    t = _tables(spark, folder)
    debtors = B.debtor_balances(t.bill_customer, t.inv_head, GROUP)
    settings = [RUNS.RunSettings.load(t.billing_run, run_id) for run_id in FEBRUARY_RUNS]
    runs = F.array(*[
        F.struct(F.lit(s.run_id).alias("run_id"), F.lit(s.channel).alias("channel"))
        for s in settings
    ])
    paired = debtors.withColumn("run", F.explode(runs)).select("run.*", "*").drop("run")
    return paired.select(
        "run_id", "channel", "cu_id", "num", "bill_name", "greeting", "email",
        ids.message_id(F.col("run_id"), F.col("channel"), F.col("stored_id"), F.col("num"),
                       F.col("bill_name"), F.col("greeting"), F.col("email")).alias("message_id"),
    )


# --------------------------------------------------------------- encodings


def encode_attachment_mime(spark: SparkSession, folder: str) -> DataFrame:
    """Each statement file as base64 in 76-character lines."""
    files = read_table(spark, folder, "statement_file")
    return files.select("path", base64_mime(F.col("content")).alias("encoded"))


def encode_attachment_flat(spark: SparkSession, folder: str) -> DataFrame:
    """Each statement file as one-line base64."""
    files = read_table(spark, folder, "statement_file")
    return files.select("path", base64_flat(F.col("content")).alias("encoded"))


def encode_message_urlsafe(spark: SparkSession, folder: str) -> DataFrame:
    """Each statement file as one-line URL-safe base64."""
    files = read_table(spark, folder, "statement_file")
    return files.select("path", base64_urlsafe(F.col("content")).alias("encoded"))


# ------------------------------------------------------------ log reports


def _log(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "delivery_log")


def log_day_key(spark: SparkSession, folder: str) -> DataFrame:
    """Each run's log day: its start time as yyyyMMdd, with no time-zone shift."""
    runs = read_table(spark, folder, "billing_run")
    return runs.select("run_id", F.date_format(F.col("run_ts"), "yyyyMMdd").alias("log_day"))


def unreached_debtors(spark: SparkSession, folder: str) -> DataFrame:
    """ECRE debtors never logged as sent, with their last logged status and time."""
    return L.unreached_debtors(_balances(spark, folder), _log(spark, folder))


def run_to_run_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Each customer's final status per run beside the previous run of the same channel."""
    return L.run_to_run_changes(_log(spark, folder), read_table(spark, folder, "billing_run"))


def format_log_line(spark: SparkSession, folder: str) -> DataFrame:
    """Delivery-log rows as legacy text lines."""
    return L.format_log_line(_log(spark, folder))


def run_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per run: time span, customers and final statuses."""
    return L.run_summary(_log(spark, folder))


def latest_status_per_customer(spark: SparkSession, folder: str) -> DataFrame:
    """Each customer's final status in each run."""
    return L.latest_status_per_customer(_log(spark, folder))


def resend_candidates(spark: SparkSession, folder: str) -> DataFrame:
    """Failed and never-sent messages per run: the retry list."""
    return L.resend_candidates(_log(spark, folder))


def delivery_daily_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Events and customers per log day and status."""
    return L.delivery_daily_counts(_log(spark, folder))


def delivery_failures(spark: SparkSession, folder: str) -> DataFrame:
    """Every distinct failed send with the first line of its error."""
    return L.delivery_failures(_log(spark, folder))


def approx_distinct_recipients(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate distinct recipients and exact customers per run."""
    return L.approx_distinct_recipients(_log(spark, folder))


def dedupe_delivery_log(spark: SparkSession, folder: str) -> DataFrame:
    """Import the log into a day-partitioned table, then rewrite only days with repeats."""
    work = new_work_folder(spark, "dedupe")
    log_path = f"{work}/delivery_log"
    _log(spark, folder).write.partitionBy("log_day").parquet(log_path)
    L.dedupe_delivery_log(spark, log_path, f"{work}/staging")
    return spark.read.schema(schemas.DELIVERY_LOG).parquet(log_path)


# --------------------------------------------------------------- text logs


def ingest_text_log(spark: SparkSession, folder: str) -> DataFrame:
    """Legacy text-log lines parsed into one event per entry."""
    return TL.ingest_text_log(read_table(spark, folder, "mail_log_text"))


def legacy_log_send_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Sends, failures, missing files and errors per text-log host and day."""
    return TL.legacy_log_send_counts(ingest_text_log(spark, folder))


# ------------------------------------------------------------------ audits


def balance_by_group(spark: SparkSession, folder: str) -> DataFrame:
    """Open pairs, debtors and balance per stored group code."""
    t = _tables(spark, folder)
    return A.balance_by_group(t.bill_customer, t.inv_head)


def duplicate_customer_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Stored customer ids held by more than one row."""
    return A.duplicate_customer_ids(read_table(spark, folder, "bill_customer"))


def orphan_invoices(spark: SparkSession, folder: str) -> DataFrame:
    """Invoices that reach no customer, with the reason."""
    t = _tables(spark, folder)
    return A.orphan_invoices(t.inv_head, t.bill_customer)


def ignored_credits(spark: SparkSession, folder: str) -> DataFrame:
    """Overpayments per invoice customer id that balances never offset."""
    return A.ignored_credits(read_table(spark, folder, "inv_head"))


def invoice_status_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Invoices and sums per open, settled, overpaid and null_amount class."""
    return A.invoice_status_counts(read_table(spark, folder, "inv_head"))


def address_problems(spark: SparkSession, folder: str) -> DataFrame:
    """ECRE debtors whose address is missing, malformed or suspicious."""
    return A.address_problems(_balances(spark, folder))


def balance_quantiles_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate quartiles and upper percentiles of ECRE balances."""
    return A.balance_quantiles_approx(_balances(spark, folder))


# ----------------------------------------------------- archive and sources


def compact_statement_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Compact the statement listing into a table keyed by file name; rejects apart."""
    work = new_work_folder(spark, "archive")
    S.compact_statement_archive(
        read_table(spark, folder, "statement_file"), f"{work}/statements", f"{work}/rejected"
    )
    return spark.read.parquet(f"{work}/statements")


def scan_sql_table(spark: SparkSession, folder: str) -> DataFrame:
    """The invoice table with its declared types, read in parallel.

    From a live database, ``sources.jdbc`` reads it in ranges of ``inv_id``.
    """
    return read_table(spark, folder, "inv_head")


#: Invoices are summed before they meet customers, so that a customer with very many is one row by then.
TEST_MODE_BALANCE_SQL = """
WITH owed AS (
  SELECT inv_cu_id, SUM(inv_total - inv_paid) AS amount
  FROM {inv_head} WHERE inv_total > inv_paid GROUP BY inv_cu_id
), billed AS (
  SELECT cu_id AS stored_id, num, bill_name, greeting, email, COUNT(*) AS copies
  FROM {bill_customer} WHERE p_grp_code = 'ECRE' GROUP BY ALL
)
SELECT ltrim(stored_id) AS cu_id, num, bill_name, greeting, 'billing-test@example.com' AS email,
       CAST(amount * copies AS DECIMAL(30,4)) AS balance_due
FROM billed JOIN owed ON stored_id = inv_cu_id
ORDER BY 1 LIMIT 3
"""


def scan_sql_query(spark: SparkSession, folder: str) -> DataFrame:
    """The test-mode balance statement, sent whole to the SQL engine holding the tables."""
    t = _tables(spark, folder)
    return spark.sql(TEST_MODE_BALANCE_SQL, inv_head=t.inv_head, bill_customer=t.bill_customer)


def validate_outbox_payloads(spark: SparkSession, folder: str) -> DataFrame:
    """Decode every February outbox payload and check it against its own row."""
    t = _tables(spark, folder)
    store = run_store(spark, folder, "validate")
    settings = [RUNS.RunSettings.load(t.billing_run, run_id) for run_id in FEBRUARY_RUNS]
    prepared = RUNS.prepare_runs(spark, t.bill_customer, t.inv_head, t.statement_file,
                                 settings, store, "validate")
    expected = [V.expected_message(prepared[s.run_id][0], s) for s in settings]
    outboxes = [prepared[s.run_id][1] for s in settings]
    # Hashed where they are read, so that no file's bytes cross the cluster.
    digests = t.statement_file.withColumn("content", F.sha2("content", 256))
    # A payload that no manifest row explains stays, and fails the check.
    listed = digests.select("path", "modification_time", "content")
    rows = S.attach_statements(_union(outboxes).join(_union(expected), "message_id", "left"), digests, "left", lambda wanted: listed)
    return V.validate_payloads(rows.withColumnRenamed("content", "content_sha256"))


def _union(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for frame in frames[1:]:
        out = out.unionByName(frame)
    return out


# ------------------------------------------------------ disputes and history


def balance_statement_lines(spark: SparkSession, folder: str) -> DataFrame:
    """The open invoices behind every ECRE balance, with a running balance."""
    t = _tables(spark, folder)
    return DP.balance_lines(t.bill_customer, t.inv_head)


def overstated_balances(spark: SparkSession, folder: str) -> DataFrame:
    """ECRE customers who would be asked for more than they owe."""
    t = _tables(spark, folder)
    return DP.overstated_balances(t.bill_customer, t.inv_head)


def sent_statement_copies(spark: SparkSession, folder: str) -> DataFrame:
    """The statement behind every message of the January run."""
    return DP.sent_copies(_log(spark, folder), read_table(spark, folder, "monthly_statement"), "run-202701-raw", "202701")


def check_month_statements(spark: SparkSession, folder: str) -> DataFrame:
    """February statements of ECRE debtors to hold back before the run."""
    files, runs = read_table(spark, folder, "monthly_statement"), read_table(spark, folder, "billing_run")
    return DP.suspect_statements(_balances(spark, folder), files, runs, "202702", "202701", "run-202701-raw")


def outdated_statements(spark: SparkSession, folder: str) -> DataFrame:
    """ECRE debtors whose statement file is older than invoices in their balance."""
    t = _tables(spark, folder)
    return DP.outdated_statements(t.bill_customer, t.inv_head, t.statement_file)


def unbilled_debts(spark: SparkSession, folder: str) -> DataFrame:
    """Open invoices of ECRE customers that no run asks for."""
    t = _tables(spark, folder)
    return DP.unbilled_debts(t.bill_customer, t.inv_head)


def failure_causes(spark: SparkSession, folder: str) -> DataFrame:
    """Why messages failed over the whole sending history, old text logs included."""
    return L.failure_causes(migrate_legacy_logs(spark, folder))


def run_send_pace(spark: SparkSession, folder: str) -> DataFrame:
    """Sending speed, busiest minute and longest pause of every attempt of a run."""
    return DP.send_pace(_log(spark, folder))


def migrate_legacy_logs(spark: SparkSession, folder: str, history: str | None = None) -> DataFrame:
    """One table of the whole sending history: the delivery log and the old text logs' entries.

    ``history`` is the table to write, partitioned by log day; a new one without it.
    Entries that the table holds already are skipped, so migrating again adds nothing,
    and completes what an earlier call left half done.
    """
    history = history or new_work_folder(spark, "history")
    if not glob_exists(spark, f"{history}/_SUCCESS"):
        _log(spark, folder).write.mode("overwrite").partitionBy("log_day").parquet(history)
    held = spark.read.schema(schemas.DELIVERY_LOG).parquet(history)
    entries = TL.ingest_text_log(read_table(spark, folder, "mail_log_text")).where("status is not null")
    entries = entries.select(
        "ts", "level", F.col("file_name").alias("run_id"), F.lit(None).cast("string").alias("message_id"), "cu_id", "recipient", "status",
        F.lit(None).cast("int").alias("status_code"), F.col("message").alias("detail"), F.regexp_extract("file_name", r"(\d{8})[^/]*$", 1).alias("log_day"),
    )
    # An entry that a log repeats stays as often as the log has it.
    known = held.join(entries.select("run_id").distinct(), "run_id", "left_semi").select(*entries.columns)
    entries.exceptAll(known).write.mode("append").partitionBy("log_day").parquet(history)
    return spark.read.schema(schemas.DELIVERY_LOG).parquet(history)
