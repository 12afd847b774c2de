"""Properties of the physical plans the library relies on."""

from __future__ import annotations

import os
import re
import tempfile

import pytest

from billrun import schemas
from billrun.operators import balances as B
from billrun.operators import log_reports as L
from billrun.plans import jobs
from billrun.plans import runs as RUNS
from billrun.sources import statements as S
from billrun.sources.tables import BillingTables
from tests.conftest import store

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInArrow", "MapInPandas", "PythonUDF")


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_outbox_plans_run_without_python(spark):
    t = BillingTables.load(spark, store("sf0.001"))
    for run_id in ("run-202702-raw", "run-202702-json", "run-202702-mime"):
        settings = RUNS.RunSettings.load(t.billing_run, run_id)
        debtors = B.debtor_balances(t.bill_customer, t.inv_head)
        ready = RUNS.classify_candidates(RUNS.select_candidates(debtors, settings), t.statement_file)
        ready = ready.where("status = 'ready'")
        outbox = RUNS.build_outbox(ready, t.statement_file, settings)
        plan = plan_of(outbox)
        assert not [node for node in PYTHON_NODES if node in plan], plan


def scans_of_content(plan: str) -> int:
    return sum("FileScan" in line and "content" in line.split("ReadSchema")[-1] for line in plan.splitlines())


def test_three_runs_read_the_statements_once(spark):
    t = BillingTables.load(spark, store("sf0.001"))
    debtors, ready = B.debtor_balances(t.bill_customer, t.inv_head), []
    for run_id in jobs.FEBRUARY_RUNS:
        settings = RUNS.RunSettings.load(t.billing_run, run_id)
        ready.append((RUNS.classify_candidates(RUNS.select_candidates(debtors, settings), t.statement_file).where("status = 'ready'"), settings))
    assert scans_of_content(plan_of(RUNS.build_outboxes(ready, S.contents_from(t.statement_file)))) == 1


def test_unwanted_files_are_dropped_before_the_exchange(spark):
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        joined = jobs.join_statement_content(spark, store("sf0.001"))
        lines = plan_of(joined).splitlines()
        scan = next(i for i, line in enumerate(lines) if "FileScan" in line and "content" in line.split("ReadSchema")[-1])
        above = [line for line in reversed(lines[:scan]) if re.search(r"\b(Filter|Exchange)\b", line) and line.index("- ") < lines[scan].index("- ")]
        assert "Filter" in above[0] and "getbit" in above[0] and "Exchange" in above[1]
        rows = joined.count()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert rows == jobs.join_statement_content(spark, store("sf0.001")).count() > 0


def test_envelopes_and_table_scan_move_no_bytes(spark):
    assert scans_of_content(plan_of(jobs.build_envelope(spark, store("sf0.001")))) == 0
    assert "Exchange" not in plan_of(jobs.scan_sql_table(spark, store("sf0.001")))


def test_one_sketch_of_recipients_for_each_run(spark):
    plan = plan_of(jobs.approx_distinct_recipients(spark, store("sf0.001")))
    sketches = [line for line in plan.splitlines() if "approx_count_distinct(" in line]
    assert sketches and not [line for line in sketches if "cu_id" in line.split("functions=")[0]], plan


def test_a_short_list_opens_only_its_files(spark, scratch):
    for n in range(6):
        with open(f"{scratch}/os_{n}.pdf", "wb") as file:
            file.write(b"%d" % n)
    files = S.read_statement_folder(spark, scratch)
    wanted = files.where("path like '%os_2.pdf' or path like '%os_4.pdf'").select("path")
    for few, opened in ((2, 2), (1, 6)):
        found = S.contents_from_folder(spark, scratch, few)(wanted)
        assert sorted(bytes(r.content) for r in found.collect()) == [b"2", b"4"]
        assert len(found.inputFiles()) == opened


def test_index_scan_reads_no_content(spark):
    plan = plan_of(jobs.classify_recipients(spark, store("sf0.001")))
    scans = [line for line in plan.splitlines() if "statement_file" in line]
    assert scans and all("content" not in line.split("ReadSchema")[-1] for line in scans)


def test_filters_reach_the_scans(spark):
    plan = plan_of(jobs.balance_due(spark, store("sf0.001")))
    assert "PushedFilters: [IsNotNull(p_grp_code), EqualTo(p_grp_code,ECRE)" in plan
    assert "ReadSchema: struct<inv_cu_id:string,inv_total:decimal(19,4),inv_paid:decimal(19,4)>" in plan


@pytest.mark.parametrize("name", ["balance_due", "run_summary", "ingest_text_log", "orphan_invoices"])
def test_results_do_not_depend_on_partition_count(spark, name):
    results = []
    for parts in ("3", "11"):
        spark.conf.set("spark.sql.shuffle.partitions", parts)
        results.append(sorted(map(tuple, getattr(jobs, name)(spark, store("sf0.01")).collect()), key=repr))
    spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert results[0] == results[1]


def test_dedupe_rewrites_only_days_with_repeats(spark):
    work = tempfile.mkdtemp(prefix="billrun-dedupe-")
    log_path = f"{work}/log"
    log = jobs.read_table(spark, store("sf0.01"), "delivery_log")
    log.write.partitionBy("log_day").parquet(log_path)
    repeated = {r.log_day for r in log.groupBy(*log.columns).count().where("count > 1").collect()}
    days = sorted(d.split("=")[1] for d in os.listdir(log_path) if d.startswith("log_day="))
    clean = [d for d in days if d not in repeated]
    assert repeated and clean

    def files(day):
        folder = f"{log_path}/log_day={day}"
        return {n: os.path.getmtime(f"{folder}/{n}") for n in os.listdir(folder)}

    before = {d: files(d) for d in clean}
    L.dedupe_delivery_log(spark, log_path, f"{work}/staging")
    assert {d: files(d) for d in clean} == before
    after = spark.read.schema(schemas.DELIVERY_LOG).parquet(log_path)
    assert after.count() == log.distinct().count()


def test_dedupe_leaves_days_from_before_day_on_untouched(spark):
    work = tempfile.mkdtemp(prefix="billrun-dedupe-")
    log_path = f"{work}/log"
    log = jobs.read_table(spark, store("sf0.01"), "delivery_log")
    log.write.partitionBy("log_day").parquet(log_path)
    repeated = sorted({r.log_day for r in log.groupBy(*log.columns).count().where("count > 1").collect()})
    assert len(repeated) >= 2
    cut = repeated[-1]
    folder = f"{log_path}/log_day={cut}"
    before = {n: os.path.getmtime(f"{folder}/{n}") for n in os.listdir(folder)}
    L.dedupe_delivery_log(spark, log_path, f"{work}/staging", before_day=cut)
    assert {n: os.path.getmtime(f"{folder}/{n}") for n in os.listdir(folder)} == before
    after = spark.read.schema(schemas.DELIVERY_LOG).parquet(log_path)
    early = after.where(f"log_day < '{cut}'")
    assert early.count() == early.distinct().count()
