"""Streams give the batch results whatever the batching and across restarts."""

from __future__ import annotations

import tempfile

from pyspark.sql import functions as F

from billrun import schemas
from billrun.operators import delivery as D
from billrun.operators import text_log as TL
from billrun.plans import jobs
from billrun.streaming import dispatch as SD
from billrun.plans import runs as RUNS
from billrun.streaming import status_counts as SC
from billrun.streaming import text_log as ST
from billrun.streaming.sources import stream_folder
from tests.conftest import store

DRAIN = {"availableNow": True}


def split_into_files(df, folder: str, key, parts: int) -> list[str]:
    """Write ``df`` as ``parts`` separate folders of files, split on ``key``."""
    paths = []
    bucket = F.abs(F.hash(key)) % parts
    for i in range(parts):
        path = f"{folder}/part{i}"
        df.where(bucket == i).coalesce(1).write.parquet(path)
        paths.append(path)
    return paths


def copy_into(spark, src: str, dest: str, schema) -> None:
    spark.read.schema(schema).parquet(src).write.mode("append").parquet(dest)


def run_until_drained(query):
    query.awaitTermination(600)
    assert query.exception() is None


def test_status_counts_survive_restarts(spark):
    log = jobs.read_table(spark, store("sf0.01"), "delivery_log")
    work = tempfile.mkdtemp(prefix="billrun-stream-")
    pieces = split_into_files(log, f"{work}/pieces", F.col("ts"), 4)
    live = f"{work}/live"
    for i, piece in enumerate(pieces):
        copy_into(spark, piece, live, schemas.DELIVERY_LOG)
        q = SC.start_status_counts(stream_folder(spark, live, schemas.DELIVERY_LOG, 1),
                                   f"{work}/counts", f"{work}/cp", DRAIN)
        run_until_drained(q)
    got = sorted(tuple(r) for r in SC.current_counts(spark, f"{work}/counts").collect())
    expected = log.groupBy("log_day", "status").agg(
        F.count(F.lit(1)).alias("events"), F.count(F.when(F.col("status") == "failed", F.col("status_code"))).alias("failed_codes"))
    assert got == sorted(tuple(r) for r in expected.collect())


def test_text_log_stream_equals_batch(spark):
    lines = jobs.read_table(spark, store("sf0.01"), "mail_log_text")
    work = tempfile.mkdtemp(prefix="billrun-stream-")
    pieces = split_into_files(lines, f"{work}/pieces", F.col("file_name"), 3)
    live = f"{work}/live"
    for piece in pieces:
        copy_into(spark, piece, live, schemas.MAIL_LOG_TEXT)
        q = ST.start_ingest(stream_folder(spark, live, schemas.MAIL_LOG_TEXT, 1),
                            f"{work}/events", f"{work}/cp", DRAIN)
        run_until_drained(q)
    got = spark.read.parquet(f"{work}/events").drop("batch_id")
    assert sorted(map(tuple, got.collect()), key=repr) == sorted(
        map(tuple, TL.ingest_text_log(lines).collect()), key=repr)


def test_dispatch_stream_sends_once_across_restarts(spark):
    folder = store("sf0.001")
    st = jobs.run_store(spark, folder, "stream-test")
    outbox = jobs.build_outboxes(spark, folder, jobs.FEBRUARY_RUNS, st)
    work = tempfile.mkdtemp(prefix="billrun-stream-")
    pieces = split_into_files(outbox, f"{work}/pieces", F.col("message_id"), 3)
    live = f"{work}/live"
    days = RUNS.run_log_days(jobs.read_table(spark, folder, "billing_run"))
    for piece in pieces:
        copy_into(spark, piece, live, schemas.OUTBOX)
        q = SD.start_dispatch(stream_folder(spark, live, schemas.OUTBOX, 1), st.log, days,
                              D.SimulatedSender, 2, f"{work}/outcomes", f"{work}/cp", DRAIN)
        run_until_drained(q)
    got = SD.read_outcomes(spark, f"{work}/outcomes").drop("ts")
    ids = [r.message_id for r in got.collect()]
    assert len(ids) == len(set(ids)) == outbox.count()
    batch = jobs.dispatch_outcomes(spark, folder)
    assert sorted(map(tuple, got.select(*batch.columns).collect())) == sorted(
        map(tuple, batch.collect()))
    logged = st.log.read().where(F.col("run_id").isin(*jobs.FEBRUARY_RUNS)).count()
    assert logged == len(ids)


def test_dispatch_stream_skips_what_a_dead_attempt_sent(spark):
    import datetime as dt

    import pyarrow as pa

    from billrun.operators.delivery import write_journal

    folder = store("sf0.001")
    st = jobs.run_store(spark, folder, "stream-dead")
    outbox = jobs.build_outboxes(spark, folder, ["run-202702-raw"], st)
    work = tempfile.mkdtemp(prefix="billrun-stream-")
    live = f"{work}/live"
    outbox.coalesce(1).write.parquet(live)
    some = outbox.limit(4).collect()
    # the journal an attempt of batch 0 would have left when it died mid-send
    rows = [{"message_id": r.message_id, "run_id": r.run_id, "channel": r.channel, "cu_id": r.cu_id,
             "recipient": r.recipient, "status": "sent", "status_code": 202, "detail": None,
             "ts": dt.datetime(2027, 2, 5, 21, 40)} for r in some]
    arrow_schema = pa.schema([("message_id", pa.string()), ("run_id", pa.string()),
                              ("channel", pa.string()), ("cu_id", pa.string()),
                              ("recipient", pa.string()), ("status", pa.string()),
                              ("status_code", pa.int32()), ("detail", pa.string()),
                              ("ts", pa.timestamp("us"))])
    write_journal(f"{work}/outcomes/batch_id=0/attempt=dead/_journal-outcomes", 0, 0, 0,
                  pa.RecordBatch.from_pylist(rows, schema=arrow_schema))
    days = RUNS.run_log_days(jobs.read_table(spark, folder, "billing_run"))
    rec = tempfile.mkdtemp(prefix="billrun-rec-")
    from tests.test_runs import recording_factory, sent_ids

    q = SD.start_dispatch(stream_folder(spark, live, schemas.OUTBOX, 1), st.log, days,
                          recording_factory(rec), 2, f"{work}/outcomes", f"{work}/cp", DRAIN)
    run_until_drained(q)
    handed = sent_ids(rec)
    assert not {r.message_id for r in some} & set(handed)
    got = SD.read_outcomes(spark, f"{work}/outcomes").collect()
    assert len(got) == outbox.count() == len({r.message_id for r in got})
    logged = st.log.read().where(F.col("run_id") == "run-202702-raw").collect()
    assert {r.message_id for r in some} <= {r.message_id for r in logged if r.status == "sent"}
    assert len(logged) == len(got)


def test_late_rows_count_in_their_own_day_after_a_restart(spark):
    import datetime as dt

    work = tempfile.mkdtemp(prefix="billrun-late-")
    live = f"{work}/live"

    def row(day, status, code):
        # log rows made up for the test
        return (dt.datetime(2027, 1, int(day[-2:]), 9), "INFO", "run-x", None, "1", "a@example.com",
                status, code, "d", day)

    batches = [
        [row("20270105", "sent", 202), row("20270105", "failed", None)],
        [row("20270106", "sent", 202)],
        [row("20270105", "sent", 202), row("20270105", "sent", 202)],  # late rows for an older day
    ]
    for rows in batches:
        spark.createDataFrame(rows, schemas.DELIVERY_LOG).coalesce(1).write.mode("append").parquet(live)
        q = SC.start_status_counts(stream_folder(spark, live, schemas.DELIVERY_LOG, 1),
                                   f"{work}/counts", f"{work}/cp", DRAIN)
        run_until_drained(q)
    got = sorted(map(tuple, SC.current_counts(spark, f"{work}/counts").collect()))
    assert got == [("20270105", "failed", 1, 0), ("20270105", "sent", 3, 0), ("20270106", "sent", 1, 0)]
