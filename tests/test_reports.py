"""Positions, approximate reports, the statement archive and the ranged scan."""

from __future__ import annotations

import math
import os
import tempfile

import duckdb
import pandas as pd
import pytest
from pyspark.sql import functions as F

from billrun import schemas
from billrun.operators import log_reports as L
from billrun.operators import ordering
from billrun.plans import jobs
from billrun.sources import jdbc
from billrun.sources import statements as S
from tests.conftest import store


@pytest.mark.parametrize("parts", [1, 3, 8])
def test_positions_follow_the_order(spark, parts):
    df = spark.createDataFrame([(f"{i % 37}", i) for i in range(500)], "k string, v long")
    placed = ordering.with_position(df, [F.col("k")], partitions=parts).collect()
    assert sorted(r.pos for r in placed) == list(range(1, 501))
    by_pos = sorted(placed, key=lambda r: r.pos)
    assert [r.k for r in by_pos] == sorted(r.k for r in placed)


def test_sort_queries(spark):
    rows = jobs.sort_by_trimmed_id(spark, store("sf0.01")).collect()
    by_pos = sorted(rows, key=lambda r: r.pos)
    assert [r.cu_id for r in by_pos] == sorted(r.cu_id for r in rows)
    assert [r.pos for r in by_pos] == list(range(1, len(rows) + 1))
    debtors = {(r.cu_id, r.email): r.stored_id for r in jobs._debtors(spark, store("sf0.01")).collect()}
    stored = sorted(jobs.sort_by_stored_id(spark, store("sf0.01")).collect(), key=lambda r: r.pos)
    keys = [debtors[(r.cu_id, r.email)] for r in stored]
    assert keys == sorted(keys)


def test_top_n_and_test_mode_query(spark):
    rows = jobs.balance_due(spark, store("sf0.01")).collect()
    first = sorted(r.cu_id for r in rows)[:3]
    assert sorted(r.cu_id for r in jobs.top_n_customers(spark, store("sf0.01")).collect()) == first
    q = jobs.scan_sql_query(spark, store("sf0.01")).collect()
    assert sorted(r.cu_id for r in q) == first
    assert all(r.email == "billing-test@example.com" for r in q)


def test_quantiles_within_rank_error(spark):
    values = sorted(float(r.balance_due) for r in jobs.balance_due(spark, store("sf0.01")).collect())
    n = len(values)
    for r in jobs.balance_quantiles_approx(spark, store("sf0.01")).collect():
        target = math.ceil(r.q * n)
        ranks = [i + 1 for i, v in enumerate(values) if v == r.balance]
        assert ranks and min(abs(k - target) for k in ranks) <= 0.01 * n


def test_approx_distinct_within_five_percent(spark):
    log = pd.read_parquet(f"{store('sf0.01')}/delivery_log.parquet")
    exact = log.dropna(subset=["recipient"]).groupby("run_id").recipient.nunique()
    customers = log.groupby("run_id").cu_id.nunique()
    for r in jobs.approx_distinct_recipients(spark, store("sf0.01")).collect():
        assert abs(r.recipients - exact.get(r.run_id, 0)) <= max(1, 0.05 * exact.get(r.run_id, 0))
        assert r.customers == customers[r.run_id]


def test_archive_round_trip_and_rejects(spark):
    files = jobs.read_table(spark, store("odd"), "statement_file")
    work = tempfile.mkdtemp(prefix="billrun-archive-")
    S.compact_statement_archive(files, f"{work}/t", f"{work}/r")
    table = {r.file_name: r for r in spark.read.parquet(f"{work}/t").collect()}
    src = pd.read_parquet(f"{store('odd')}/statement_file.parquet")
    src["name"] = src.path.str.rsplit("/", n=1).str[-1]
    usable = src[src.name.str.startswith("os_") & src.name.str.endswith(".pdf")
                 & (src.name.str.len() >= 7) & (src.length > 0)]
    assert set(table) == set(usable.name)
    for _, f in usable.iterrows():
        row = table[f["name"]]
        assert bytes(row.content) == bytes(f.content)
        assert row.cu_key == f["name"][3:-4]
    rejects = spark.read.parquet(f"{work}/r").collect()
    assert len(rejects) + len(table) == len(src)
    assert {r.reason for r in rejects} <= {"empty_file", "wrong_case", "not_a_statement_name"}


def test_live_statement_folder(spark):
    folder = tempfile.mkdtemp(prefix="billrun-folder-")
    for name, data in [("os_1.pdf", b"%PDF-1"), ("os_2.pdf", b""), ("OS_3.PDF", b"x")]:
        with open(os.path.join(folder, name), "wb") as fh:
            fh.write(data)
    files = S.read_statement_folder(spark, folder)
    assert [r.file_name for r in S.statement_index(files).collect()] == ["os_1.pdf"]
    plan = S.statement_index(files)._jdf.queryExecution().executedPlan().toString()
    assert "content" not in plan.split("ReadSchema")[-1].split("\n")[0]
    missing = S.read_statement_folder(spark, folder + "/does-not-exist")
    assert missing.count() == 0


def test_range_predicates_cover_every_row():
    import duckdb

    con = duckdb.connect()
    con.execute("CREATE TABLE t AS SELECT * FROM (VALUES (NULL), (-5), (10), (11), (500), (999), "
                "(1000), (5000)) v(inv_id)")
    for lower, upper, parts in [(10, 1000, 7), (10, 1000, 1), (5, 5, 3), (0, 3, 10)]:
        preds = jdbc.range_predicates("inv_id", lower, upper, parts)
        hits = con.execute(
            "SELECT " + " + ".join(f"CASE WHEN {p} THEN 1 ELSE 0 END" for p in preds) + " FROM t"
        ).fetchall()
        assert [h[0] for h in hits] == [1] * 8, (lower, upper, parts, preds)


def test_scan_sql_table_keeps_every_row(spark):
    path = store("sf0.01")
    got = jobs.scan_sql_table(spark, path)
    src = jobs.read_table(spark, path, "inv_head")
    assert got.count() == src.count()
    assert got.exceptAll(src).count() == 0 and src.exceptAll(got).count() == 0
    assert [f.dataType for f in got.schema.fields] == [f.dataType for f in schemas.INV_HEAD.fields]


def test_salted_join_equals_plain_join(spark):
    from billrun.operators.skew import hot_keys, salted_join

    left = spark.createDataFrame(
        [("hot" if i % 3 else f"k{i % 7}", i) for i in range(3000)] + [(None, -1)], "k string, v long")
    right = spark.createDataFrame(
        [("hot", "a"), ("hot", "b"), ("k0", "c"), ("k3", "d"), (None, "e")], "rk string, w string")
    assert [r._hot_key for r in hot_keys(left, F.col("k"), 0.1).collect()] == ["hot"]
    for how in ("inner", "left"):
        got = salted_join(left, right, "k", "rk", how, salts=8).select("k", "v", "rk", "w")
        plain = left.join(right, left["k"] == right["rk"], how).select("k", "v", "rk", "w")
        assert sorted(map(tuple, got.collect()), key=repr) == sorted(map(tuple, plain.collect()), key=repr)


def test_source_errors_fail_the_job(spark):
    # a made-up JDBC address for which no driver exists: nothing is contacted
    url = "jdbc:nosuchdatabase://billing.example.com/ledger"
    with pytest.raises(Exception):
        jdbc.read_query(spark, url, "SELECT 1", {}).collect()
    with pytest.raises(Exception):
        jdbc.read_invoice_table(spark, url, "inv_head", {}, 1, 100, 4).collect()


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_failure_causes_match_sql_over_the_history(spark, folder, scratch):
    history = f"{scratch}/history"
    jobs.migrate_legacy_logs(spark, store(folder), history)
    con = duckdb.connect()
    con.execute(f"CREATE VIEW history AS SELECT * FROM read_parquet('{history}/*/*.parquet', hive_types={{'log_day': VARCHAR}})")
    want = con.execute(L.FAILURE_CAUSES_SQL).fetchall()
    got = jobs.failure_causes(spark, store(folder)).collect()
    assert len(want) > 1 and sorted(map(tuple, got), key=repr) == sorted(want, key=repr)


def test_migration_completes_what_broke_off(spark, scratch):
    whole, half = f"{scratch}/whole", f"{scratch}/half"
    rows = jobs.migrate_legacy_logs(spark, store("sf0.01"), whole)
    legacy = rows.where("run_id like '/logs/%'")
    # made up for the test: half of each text log arrived before the job broke off
    jobs.read_table(spark, store("sf0.01"), "delivery_log").write.partitionBy("log_day").parquet(half)
    legacy.where("crc32(detail) % 2 = 0").write.mode("append").partitionBy("log_day").parquet(half)
    for _ in range(2):
        again = jobs.migrate_legacy_logs(spark, store("sf0.01"), half)
        assert again.count() == rows.count() and again.exceptAll(rows).isEmpty()


def test_month_folder_leaves_out_files_below_it(spark):
    from billrun.operators.disputes import month_statements

    paths = ["202701/os_5.pdf", "202701/old/os_5.pdf", "202702/os_5.pdf", "2027010/os_5.pdf"]
    files = spark.createDataFrame([(f"file:/data/billing/months/{p}",) for p in paths], "path string")
    assert [r.path[-15:] for r in month_statements(files, "202701").collect()] == ["202701/os_5.pdf"]
