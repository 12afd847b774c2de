"""Statement runs end to end with a recording stand-in sender (no mail leaves)."""

from __future__ import annotations

import dataclasses
import datetime as dt
import os
import re
import tempfile

import pytest
from pyspark.sql import functions as F

from billrun import schemas
from billrun.operators import delivery as D
from billrun.plans import jobs
from billrun.plans import runs as RUNS
from billrun.sources.tables import BillingTables, table_path
from tests.conftest import store

FOLDER = "sf0.01"


def recording_factory(folder: str):
    """A sender that records every call in per-process files and fails like the stand-in."""

    def factory():
        class Recorder:
            def __init__(self):
                self.out = open(os.path.join(folder, f"sent-{os.getpid()}-{id(self)}.txt"), "a")

            def send(self, message):
                self.out.write(message["message_id"] + "\n")
                self.out.flush()
                cu = message["cu_id"] or ""
                if re.fullmatch(r"[0-9]+", cu) and int(cu) % 13 == 0:
                    raise RuntimeError("rejected (made up for the test)")
                return 202

            def close(self):
                self.out.close()

        return Recorder()

    return factory


def sent_ids(folder: str) -> list[str]:
    ids = []
    for name in os.listdir(folder):
        if name.startswith("sent-"):
            with open(os.path.join(folder, name)) as fh:
                ids += [line.strip() for line in fh if line.strip()]
    return ids


def expected_status(row) -> str:
    if row.status != "ready":
        return row.status
    if re.fullmatch(r"[0-9]+", row.cu_id) and int(row.cu_id) % 13 == 0:
        return "failed"
    return "sent"


@pytest.fixture(scope="module")
def tables(spark):
    return BillingTables.load(spark, store(FOLDER))


def new_store(spark):
    return RUNS.RunStore.in_folder(
        spark, tempfile.mkdtemp(prefix="billrun-run-"),
        earlier_logs=[table_path(store(FOLDER), "delivery_log")])


def run(spark, tables, settings, run_store, rec, concurrency=3):
    return RUNS.statement_run(spark, tables.bill_customer, tables.inv_head, tables.statement_file,
                              settings, run_store, recording_factory(rec), concurrency)


def test_raw_run_statuses_log_and_rerun(spark, tables):
    settings = RUNS.RunSettings.load(tables.billing_run, "run-202702-raw")
    st, rec = new_store(spark), tempfile.mkdtemp(prefix="billrun-rec-")
    events = run(spark, tables, settings, st, rec).collect()

    classified = jobs.classify_recipients(spark, store(FOLDER)).collect()
    expected = sorted((r.cu_id, r.email, expected_status(r)) for r in classified)
    assert sorted((e.cu_id, e.recipient, e.status) for e in events) == expected

    assert all(e.log_day == "20270205" for e in events)
    levels = {"sent": "INFO", "failed": "ERROR"}
    assert all(e.level == levels.get(e.status, "WARNING") for e in events)
    assert all(e.detail for e in events)
    assert all((e.status_code == 202) == (e.status == "sent") for e in events)
    assert len({e.message_id for e in events}) == len(events)

    # each ready message handed over exactly once
    handed = sent_ids(rec)
    ready = [e.message_id for e in events if e.status in ("sent", "failed")]
    assert sorted(handed) == sorted(ready)

    # outbox partitioned by run and channel, log partitioned by day
    assert os.path.isdir(os.path.join(st.outbox_path, "run_id=run-202702-raw", "channel=raw"))
    assert os.path.isdir(os.path.join(st.log.path, "log_day=20270205"))
    appended = spark.read.schema(schemas.DELIVERY_LOG).parquet(st.log.path).count()
    assert appended == len(events)

    # a re-run skips logged successes and repeats everything else
    again = run(spark, tables, settings, st, rec).collect()
    first_rest = sorted((e.cu_id, e.recipient, e.status, e.message_id)
                        for e in events if e.status != "sent")
    assert sorted((e.cu_id, e.recipient, e.status, e.message_id) for e in again) == first_rest
    handed_twice = sent_ids(rec)
    sent_first = {e.message_id for e in events if e.status == "sent"}
    assert all(handed_twice.count(m) == 1 for m in sent_first)


def test_trial_takes_first_three_by_trimmed_id_and_overrides(spark, tables):
    settings = RUNS.RunSettings.load(tables.billing_run, "run-202702-trial")
    rec = tempfile.mkdtemp(prefix="billrun-rec-")
    events = run(spark, tables, settings, new_store(spark), rec).collect()
    debtors = sorted(r.cu_id for r in jobs.balance_due(spark, store(FOLDER)).collect())
    assert sorted(e.cu_id for e in events) == debtors[:3]
    assert all(e.recipient == "billing-test@example.com" for e in events)
    assert all(e.status != "no_email" for e in events)


def test_json_limit_orders_by_stored_id(spark, tables):
    settings = dataclasses.replace(
        RUNS.RunSettings.load(tables.billing_run, "run-202702-json"), max_customers=5)
    events = run(spark, tables, settings, new_store(spark), tempfile.mkdtemp()).collect()
    by_stored = sorted(
        (r.stored_id, r.cu_id) for r in jobs._debtors(spark, store(FOLDER)).collect())
    assert len(by_stored) > 5
    assert sorted(e.cu_id for e in events) == sorted(cu for _, cu in by_stored[:5])


def test_logged_success_of_same_recipient_is_skipped(spark, tables):
    settings = RUNS.RunSettings.load(tables.billing_run, "run-202702-mime")
    st = new_store(spark)
    ready = jobs.classify_recipients(spark, store(FOLDER)).where(F.col("status") == "ready").first()
    prior = spark.createDataFrame(
        [(None, "INFO", settings.run_id, "x" * 32, ready.cu_id, ready.email, "sent", 202,
          "sent earlier (made up for the test)", "20270205"),
         (None, "INFO", settings.run_id, "y" * 32, ready.cu_id, "other@example.com", "sent", 202,
          "sent earlier to another address (made up for the test)", "20270205")],
        schemas.DELIVERY_LOG)
    st.log.append(prior)
    events = run(spark, tables, settings, st, tempfile.mkdtemp()).collect()
    assert not [e for e in events if e.cu_id == ready.cu_id and e.recipient == ready.email]


def test_dispatch_rows_do_not_depend_on_concurrency(spark):
    outbox = jobs.build_outbox_raw(spark, store("sf0.001"))
    results = []
    for n in (1, 5):
        out = D.dispatch(outbox, D.SimulatedSender, n, tempfile.mkdtemp() + "/o")
        results.append(sorted(tuple(r) for r in out.drop("ts").collect()))
    assert results[0] == results[1]
    assert {r[5] for r in results[0]} <= {"sent", "failed"}


def test_dispatch_refuses_speculation(spark, monkeypatch):
    monkeypatch.setattr("billrun.operators.delivery.check_no_speculation",
                        lambda s: (_ for _ in ()).throw(RuntimeError("speculation")))
    with pytest.raises(RuntimeError):
        D.dispatch(jobs.build_outbox_raw(spark, store("sf0.001")), D.SimulatedSender, 1,
                   tempfile.mkdtemp() + "/o")


def test_failed_send_detail_and_code(spark):
    out = jobs.dispatch_outcomes(spark, store("sf0.001")).collect()
    failed = [r for r in out if r.status == "failed"]
    assert failed and all(r.detail and r.status_code is None for r in failed)
    assert all(r.status_code == 202 and r.detail is None for r in out if r.status == "sent")
    assert all(int(r.cu_id) % 13 == 0 for r in failed)


def test_dispatch_again_after_logging_hands_over_only_failures(spark, tables):
    folder = store("sf0.001")
    st = jobs.run_store(spark, folder, "dispatch-twice")
    outbox = jobs.build_outboxes(spark, folder, jobs.FEBRUARY_RUNS, st)
    days = RUNS.run_log_days(tables.billing_run)
    first = RUNS.dispatch_and_log(outbox, st, days, D.SimulatedSender, 3, "first").collect()
    second = RUNS.dispatch_and_log(outbox, st, days, D.SimulatedSender, 3, "second").collect()
    assert sorted(r.message_id for r in second) == sorted(
        r.message_id for r in first if r.status == "failed")
    logged = st.log.read().where(F.col("run_id").isin(*jobs.FEBRUARY_RUNS))
    assert logged.count() == len(first) + len(second)
    assert {r.log_day for r in logged.collect()} == {"20270205"}


def test_retried_dispatch_task_reuses_journaled_outcomes(tmp_path):
    import pyarrow as pa

    from billrun.operators.delivery import _send_partition

    rows = [{"message_id": f"m{i:02d}", "run_id": "r", "channel": "raw", "cu_id": str(i),
             "recipient": f"c{i}@example.com", "payload": "{}"} for i in range(1, 31)]
    batches = [pa.RecordBatch.from_pylist(rows[i:i + 10]) for i in range(0, 30, 10)]
    calls = []

    def factory():
        class Counting:
            def send(self, message):
                calls.append(message["message_id"])
                return 202

            def close(self):
                pass

        return Counting()

    journal = str(tmp_path / "journal")
    first = _send_partition(factory, journal)(iter(batches))
    next(first)
    next(first)
    first.close()  # the task dies after two batches
    assert len(calls) == 20
    out = list(_send_partition(factory, journal)(iter(batches)))
    assert len(calls) == 30  # the retry sends only the third batch
    got = [r for b in out for r in b.to_pylist()]
    assert sorted(r["message_id"] for r in got) == sorted(r["message_id"] for r in rows)
    assert all(r["status"] == "sent" and r["status_code"] == 202 for r in got)


def test_rerun_after_a_crash_before_logging_does_not_resend(spark, tables):
    settings = RUNS.RunSettings.load(tables.billing_run, "run-202702-json")
    st, rec = new_store(spark), tempfile.mkdtemp(prefix="billrun-rec-")
    debtors = jobs._debtors(spark, store(FOLDER))
    # first attempt: prepared and dispatched, then the job died before logging
    _, outbox = RUNS.prepare_run(spark, debtors, tables.statement_file, settings, st, "crashed")
    first = D.dispatch(outbox, recording_factory(rec), 2,
                       f"{st.attempt_folder(settings.run_id, 'crashed')}/outcomes").collect()
    sent_first = {r.message_id for r in first if r.status == "sent"}
    assert sent_first
    events = run(spark, tables, settings, st, rec).collect()
    handed = sent_ids(rec)
    assert all(handed.count(m) == 1 for m in sent_first)
    assert not sent_first & {e.message_id for e in events}
    logged = st.log.read().where(F.col("run_id") == settings.run_id)
    assert sent_first <= {r.message_id for r in logged.where(F.col("status") == "sent").collect()}


def test_rerun_after_dispatch_died_midway_uses_the_journal(spark, tables):
    import datetime as dt

    import pyarrow as pa

    from billrun.operators.delivery import write_journal

    settings = RUNS.RunSettings.load(tables.billing_run, "run-202702-mime")
    st, rec = new_store(spark), tempfile.mkdtemp(prefix="billrun-rec-")
    debtors = jobs._debtors(spark, store(FOLDER))
    _, outbox = RUNS.prepare_run(spark, debtors, tables.statement_file, settings, st, "died")
    some = outbox.limit(5).collect()
    # the journal a dying dispatch task would have left behind for its first batch
    batch = pa.RecordBatch.from_pylist(
        [{"message_id": r.message_id, "run_id": r.run_id, "channel": r.channel, "cu_id": r.cu_id,
          "recipient": r.recipient, "status": "sent", "status_code": 202, "detail": None,
          "ts": dt.datetime(2027, 2, 5, 21, 31)} for r in some],
        schema=pa.schema([("message_id", pa.string()), ("run_id", pa.string()),
                          ("channel", pa.string()), ("cu_id", pa.string()),
                          ("recipient", pa.string()), ("status", pa.string()),
                          ("status_code", pa.int32()), ("detail", pa.string()),
                          ("ts", pa.timestamp("us"))]))
    journal = f"{st.attempt_folder(settings.run_id, 'died')}/_journal-outcomes"
    write_journal(journal, 0, 0, 0, batch)
    events = run(spark, tables, settings, st, rec).collect()
    journaled = {r.message_id for r in some}
    assert not journaled & set(sent_ids(rec))
    assert not journaled & {e.message_id for e in events}
    logged = {r.message_id for r in st.log.read().where(F.col("status") == "sent").collect()}
    assert journaled <= logged


def test_rate_limit_spaces_out_sends(tmp_path):
    import time

    import pyarrow as pa

    from billrun.operators.delivery import _send_partition

    rows = [{"message_id": f"m{i}", "run_id": "r", "channel": "raw", "cu_id": str(i),
             "recipient": "x@example.com", "payload": "{}"} for i in range(1, 11)]
    start = time.monotonic()
    out = list(_send_partition(D.SimulatedSender, None, per_second=50.0)(
        iter([pa.RecordBatch.from_pylist(rows)])))
    assert time.monotonic() - start >= 9 / 50.0
    assert sum(b.num_rows for b in out) == 10


def test_doubled_outbox_rows_are_handed_over_once(spark):
    outbox = jobs.build_outbox_raw(spark, store("sf0.001"))
    rec = tempfile.mkdtemp(prefix="billrun-rec-")
    out = D.dispatch(outbox.unionByName(outbox), recording_factory(rec), 3,
                     tempfile.mkdtemp() + "/o").collect()
    handed = sent_ids(rec)
    assert len(handed) == len(set(handed)) == outbox.count() == len(out)


def test_one_statement_per_name_newest_wins(spark):
    import datetime as dt

    from billrun.sources.statements import statement_by_name

    files = spark.createDataFrame(
        [("file:/a/os_1.pdf", dt.datetime(2027, 1, 1), 3, b"old"),
         ("file:/b/os_1.pdf", dt.datetime(2027, 2, 1), 3, b"new"),
         ("file:/b/os_2.pdf", dt.datetime(2027, 2, 1), 0, b"")],
        schemas.STATEMENT_FILE)
    got = {r.file_name: bytes(r.content) for r in statement_by_name(files).collect()}
    assert got == {"os_1.pdf": b"new"}


def test_run_from_a_compacted_archive_matches_the_folder(spark, tables):
    from billrun.sources.statements import archive_listing, compact_statement_archive

    work = tempfile.mkdtemp(prefix="billrun-archive-")
    compact_statement_archive(tables.statement_file, f"{work}/t", f"{work}/r")
    listing = archive_listing(spark, f"{work}/t", "file:/data/billing/statements")
    settings = RUNS.RunSettings.load(tables.billing_run, "run-202702-json")

    def events(files):
        out = RUNS.statement_run(spark, tables.bill_customer, tables.inv_head, files, settings,
                                 new_store(spark), D.SimulatedSender, 2)
        return sorted((e.cu_id, e.recipient, e.status, e.message_id) for e in out.collect())

    assert events(listing) == events(tables.statement_file)


def test_run_on_odd_rows_gives_every_debtor_its_status(spark):
    odd = BillingTables.load(spark, store("odd"))
    settings = RUNS.RunSettings.load(odd.billing_run, "run-202702-mime")
    st = RUNS.RunStore.in_folder(spark, tempfile.mkdtemp(prefix="billrun-odd-"),
                                 earlier_logs=[table_path(store("odd"), "delivery_log")])
    events = RUNS.statement_run(spark, odd.bill_customer, odd.inv_head, odd.statement_file,
                                settings, st, D.SimulatedSender, 3).collect()
    classified = jobs.classify_recipients(spark, store("odd")).collect()
    assert sorted(((e.cu_id, e.recipient, e.status) for e in events), key=repr) == sorted(
        ((r.cu_id, r.email, expected_status(r)) for r in classified), key=repr)
    assert len({e.message_id for e in events}) == len(events)


def test_run_of_a_group_without_debtors_is_empty(spark, tables):
    settings = dataclasses.replace(RUNS.RunSettings.load(tables.billing_run, "run-202702-raw"),
                                   p_grp_code="NO-SUCH-GROUP")
    st = new_store(spark)
    events = run(spark, tables, settings, st, tempfile.mkdtemp())
    assert events.count() == 0
    assert st.log.read().where(F.col("run_id") == settings.run_id).count() == 0


def test_logged_events_render_as_lines_the_text_log_parser_reads_back(spark, tables):
    from billrun.operators import log_reports as L
    from billrun.operators import text_log as TL

    settings = RUNS.RunSettings.load(tables.billing_run, "run-202702-raw")
    events = run(spark, tables, settings, new_store(spark), tempfile.mkdtemp())
    lines = L.format_log_line(events).select(
        F.concat(F.lit("/logs/rendered/email_log_"), F.col("log_day"), F.lit(".txt")).alias("file_name"),
        F.monotonically_increasing_id().alias("line_no"), "line")
    parsed = TL.ingest_text_log(lines).collect()
    logged = events.collect()
    # only addresses without line breaks survive as one line
    expected = sorted(((e.status, e.cu_id, e.recipient if e.status in ("sent", "failed") else None)
                       for e in logged if e.status in ("sent", "failed", "missing_statement")),
                      key=repr)
    got = sorted(((p.status, p.cu_id, p.recipient) for p in parsed if p.status), key=repr)
    assert got == expected


def test_speculation_is_refused():
    from billrun.session import check_no_speculation

    class Conf:
        def __init__(self, value):
            self.value = value

        def get(self, key, default=None):
            return self.value if key == "spark.speculation" else default

    class Session:
        """A stand-in session exposing only the configuration the check reads."""

        def __init__(self, value):
            conf = Conf(value)
            self.sparkContext = type("Context", (), {"getConf": lambda _self: conf})()

    check_no_speculation(Session("false"))
    with pytest.raises(RuntimeError):
        check_no_speculation(Session("true"))


def test_statement_without_write_time_is_still_attached(spark):
    from billrun.sources.statements import attach_statements

    files = spark.createDataFrame(
        [("file:/s/os_1.pdf", None, 3, b"abc"), ("file:/s/os_2.pdf", None, 2, b"xy")],
        schemas.STATEMENT_FILE)
    rows = spark.createDataFrame([("os_1.pdf",), ("os_2.pdf",), ("os_3.pdf",)], "file_name string")
    got = {r.file_name: bytes(r.content) for r in attach_statements(rows, files).collect()}
    assert got == {"os_1.pdf": b"abc", "os_2.pdf": b"xy"}


def test_log_lookup_finds_a_run_under_any_day(spark):
    st = new_store(spark)
    # log rows made up for the test: a run that was first tried a month before its present day
    rows = [(dt.datetime(2026, 12, 1), "INFO", "moved", "m1", "1", "a@example.com", "sent", 202, "d", "20261201"),
            (dt.datetime(2027, 1, 5), "INFO", "moved", "m2", "2", "b@example.com", "sent", 202, "d", "20270105")]
    st.log.append(spark.createDataFrame(rows, schemas.DELIVERY_LOG))
    outbox = spark.createDataFrame([("moved",)], "run_id string")
    assert {r.message_id for r in RUNS.runs_log(st.log, outbox).collect()} == {"m1", "m2"}


def test_catch_up_sends_the_months_own_file_to_unreached_customers_once(spark, tables):
    work, month = tempfile.mkdtemp(prefix="billrun-catch-up-"), "file:/data/billing/months/202701/os_"
    log = tables.delivery_log.where(F.col("run_id") == "run-202701-raw").select("cu_id", "status").collect()
    unreached = {r.cu_id for r in log} - {r.cu_id for r in log if r.status == "sent"}
    debtors = [(r.cu_id, r.email) for r in jobs._debtors(spark, store(FOLDER)).collect() if r.cu_id in unreached]
    listed = spark.read.parquet(store(FOLDER) + "/monthly_statement.parquet").where("length > 0").select("path").collect()
    files = {r.path for r in listed}

    def expected(cu_id, email):
        path = f"{month}{cu_id}.pdf" if f"{month}{cu_id}.pdf" in files else None
        if not email:
            return path, "no_email"
        if path is None:
            return path, "missing_statement"
        if "\r" in email or "\n" in email:
            return path, "invalid_header"
        return path, "failed" if cu_id.isdigit() and int(cu_id) % 13 == 0 else "sent"

    first = jobs.statement_run_catch_up(spark, store(FOLDER), work).collect()
    assert first and len({r.message_id for r in first}) == len(first)
    assert sorted(map(repr, [(r.cu_id, r.recipient, r.path, r.status) for r in first])) == sorted(
        repr((*d, *expected(*d))) for d in debtors)
    assert all(r.status_code == (202 if r.status == "sent" else None) for r in first)
    reached = {r.cu_id for r in first if r.status == "sent"}
    second = jobs.statement_run_catch_up(spark, store(FOLDER), work).collect()
    assert sorted(r.message_id for r in second) == sorted(r.message_id for r in first if r.cu_id not in reached)


def test_catch_up_ignores_a_newer_file_below_the_months_folder(spark, tables):
    """The file of a run is the one that lies where the month keeps it, whatever lies deeper."""
    from billrun.operators.disputes import month_statements

    settings = RUNS.RunSettings.load(tables.billing_run, "run-202701-raw")
    ready = jobs.classify_recipients(spark, store(FOLDER)).where("status = 'ready'").first()
    month = "file:/data/billing/months/202701/"
    files = spark.createDataFrame(
        [(f"{month}os_{ready.cu_id}.pdf", dt.datetime(2026, 12, 30), 3, b"own"), (f"{month}old/os_{ready.cu_id}.pdf", dt.datetime(2027, 2, 1), 3, b"old")],
        schemas.STATEMENT_FILE)
    debtors = jobs._debtors(spark, store(FOLDER)).where(F.col("cu_id") == ready.cu_id)
    located = RUNS.classify_candidates(RUNS.select_candidates(debtors, settings), month_statements(files, "202701"))
    assert {r.statement_path for r in located.collect()} == {f"{month}os_{ready.cu_id}.pdf"}


def test_resumed_run_tries_everyone_its_log_does_not_show_as_sent(spark, tables, scratch):
    debtors = jobs.classify_recipients(spark, store(FOLDER))
    # The January log with today's addresses, changed for the test: the stored ones have all been replaced since.
    emails = debtors.groupBy("cu_id").agg(F.max("email").alias("email"))
    log = tables.delivery_log.join(emails, "cu_id", "left").withColumn("recipient", F.coalesce("email", "recipient")).select(*tables.delivery_log.columns)
    log.write.parquet(f"{scratch}/log")
    st = RUNS.RunStore.in_folder(spark, f"{scratch}/store", earlier_logs=[f"{scratch}/log"])
    sent = {(r.cu_id, r.recipient) for r in log.where("run_id = 'run-202701-raw' and status = 'sent'").collect()}
    everyone = debtors.collect()
    left = [(r.cu_id, r.email, expected_status(r)) for r in everyone if (r.cu_id, r.email) not in sent]
    settings = RUNS.RunSettings.load(tables.billing_run, "run-202701-raw")
    got = run(spark, tables, settings, st, tempfile.mkdtemp(prefix="billrun-rec-")).collect()
    assert 0 < len(left) < len(everyone) and {r.run_id for r in got} == {"run-202701-raw"}
    assert sorted((repr((r.cu_id, r.recipient, r.status)) for r in got)) == sorted(map(repr, left))
    assert all(r.status_code == (202 if r.status == "sent" else None) for r in got)
