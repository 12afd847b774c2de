"""Draining the outbox as a stream.

Each micro-batch of new outbox rows is dispatched once: rows whose run,
customer and recipient are already logged as sent are skipped, and outcomes
of batch ``n`` are written under ``batch_id=n/attempt=k``, then appended to
the delivery log.  If a batch is re-run after a failure, messages that any
earlier attempt of it handed over (its committed outcomes, or the send
journal of an attempt that died while sending) are not handed over again;
their recorded outcomes stand and reach the log if they had not.  The
checkpoint records which outbox files were taken, so a restart resumes with
the next ones.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from billrun import schemas
from billrun.operators import delivery as D
from billrun.plans.runs import log_unlogged, recorded_outcomes, runs_log


def read_outcomes(spark: SparkSession, outcomes_root: str) -> DataFrame:
    """Outcomes of every batch, one row per message."""
    found = recorded_outcomes(spark, f"{outcomes_root}/batch_id=*/attempt=*")
    if found is None:
        return spark.createDataFrame([], schemas.OUTCOME)
    return found.dropDuplicates(["message_id"])


def start_dispatch(
    outbox_stream: DataFrame,
    log: D.DeliveryLog,
    log_days: DataFrame,
    sender_factory: D.SenderFactory,
    concurrency: int,
    outcomes_root: str,
    checkpoint: str,
    trigger: dict,
):
    """Start draining ``outbox_stream``; see the module notes for retries."""
    spark = outbox_stream.sparkSession

    def logged_before(logged: DataFrame) -> DataFrame:
        """Without this stream's own messages: another one to the same customer is still due."""
        own = recorded_outcomes(spark, f"{outcomes_root}/batch_id=*/attempt=*")
        return logged if own is None else logged.join(own.select("message_id"), "message_id", "left_anti").select(logged.columns)

    def deliver(batch: DataFrame, batch_id: int) -> None:
        attempts = f"{outcomes_root}/batch_id={batch_id}/attempt=*"
        prior = recorded_outcomes(spark, attempts)
        pending = batch if prior is None else batch.join(
            prior.select("message_id"), "message_id", "left_anti")
        if not pending.isEmpty():
            path = f"{outcomes_root}/batch_id={batch_id}/attempt={uuid.uuid4().hex[:12]}/outcomes"
            logged = runs_log(log, pending)
            # Earlier batches are only read if something might have been sent before.
            repeats = pending.join(D.logged_successes(logged), ["run_id", "cu_id", "recipient"], "left_semi")
            D.dispatch(pending, sender_factory, concurrency, path, log=None if repeats.isEmpty() else logged_before(logged))
        recorded = recorded_outcomes(spark, attempts)
        if recorded is not None:
            log_unlogged(log, recorded, log_days)

    return (
        outbox_stream.writeStream.option("checkpointLocation", checkpoint)
        .foreachBatch(deliver)
        .trigger(**trigger)
        .start()
    )
