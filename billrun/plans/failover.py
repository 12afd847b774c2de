"""Billing every debtor once although mail services fail.

Channels are tried in order.  Whoever one channel does not deliver to gets the message on
the next, built for that channel, until one accepts it.  Every channel keeps its own run
id, so its outbox, outcomes and log rows are those of a run of that channel alone.
"""

from __future__ import annotations

import datetime as dt
import functools

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from billrun.operators import balances as B
from billrun.operators import delivery as D
from billrun.operators import matching as M
from billrun.plans import runs as RUNS
from billrun.sources.statements import contents_from


def failover_run(
    spark: SparkSession,
    customers: DataFrame,
    invoices: DataFrame,
    files: DataFrame,
    channels: list[tuple[RUNS.RunSettings, D.SenderFactory]],
    store: RUNS.RunStore,
    concurrency: int = 4,
    attempt: str | None = None,
) -> DataFrame:
    """Send each debtor's statement on the first of ``channels`` that delivers it.

    All runs bill the group of the first one.  Debtors whom any of the runs reached
    before, at the same address, are left out.  Returns ``cu_id, recipient, status,
    channel, attempts``, one row per debtor: the last channel tried and how many were.
    Debtors who cannot be sent anything have no channel.  Every attempt is logged under
    its channel's run.
    """
    attempt = attempt or dt.datetime.now().strftime("%Y%m%dT%H%M%S%f")
    runs = [run for run, _ in channels]
    log_days = spark.createDataFrame([(run.run_id, run.log_day) for run in runs], "run_id string, log_day string")
    for run in runs:
        RUNS.log_earlier_attempts(spark, store.log, store.attempt_folder(run.run_id, "*"), log_days)
    first = RUNS.select_candidates(B.debtor_balances(customers, invoices, runs[0].p_grp_code), runs[0])
    reached = D.logged_successes(store.log.read().where(F.col("run_id").isin([run.run_id for run in runs])))
    due = RUNS.classify_candidates(first, files).join(reached.drop("run_id"), ["cu_id", "recipient"], "left_anti")
    path = f"{store.attempt_folder(runs[0].run_id, attempt)}/manifest"
    due.withColumnRenamed("message_id", "debtor").write.parquet(path)
    due = spark.read.parquet(path)

    left, tried = due.where(F.col("status") == M.READY), []
    for n, (run, sender) in enumerate(channels, 1):
        ready = left.withColumn("run_id", F.lit(run.run_id)).withColumn("message_id", RUNS.message_id_for(run))
        folder = store.attempt_folder(run.run_id, attempt)
        RUNS.write_outbox(RUNS.build_outboxes([(ready, run)], contents_from(files, RUNS.FEW)), store.outbox_path, attempt)
        outbox = RUNS.read_outbox(spark, store.outbox_path, run.run_id, attempt)
        outcomes = D.dispatch(outbox, sender, concurrency, f"{folder}/outcomes")
        store.log.append(RUNS.outcome_log_rows(outcomes, log_days))
        RUNS.mark_logged(spark, folder)
        answered = ready.select("debtor", "message_id").join(outcomes.select("message_id", "status", "channel"), "message_id")
        tried.append(answered.select("debtor", F.struct(F.lit(n).alias("attempts"), "status", "channel").alias("last")))
        failed = tried[-1].where(F.col("last.status") != D.SENT).select("debtor")
        left = left.join(failed, "debtor", "left_semi")

    last = functools.reduce(DataFrame.unionByName, tried).groupBy("debtor").agg(F.max("last").alias("last"))
    return due.join(last, "debtor", "left").select(
        "cu_id", "recipient", F.coalesce("last.status", "status").alias("status"), "last.channel", F.coalesce("last.attempts", F.lit(0)).alias("attempts")
    )
