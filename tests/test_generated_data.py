"""Parsers, log reports and money queries on generated data full of edge cases."""

from __future__ import annotations

import datetime as dt
import random
import re
import tempfile

import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from billrun import schemas
from billrun.operators import log_reports as L
from billrun.operators import text_log as TL
from tests.oracle import assert_same
from tests.test_text_log import brute_force

STATUSES = ["sent", "failed", "missing_statement", "no_email", "invalid_header"]


def generated_text_logs(rng: random.Random) -> pd.DataFrame:
    """Made-up text-log files: entries, continuations, torn and repeated lines."""
    rows = []
    for f in range(6):
        name = f"/logs/mailer-{f % 3:02d}/email_log_2025{f + 1:02d}05.txt"
        lines = []
        if rng.random() < 0.5:
            lines.append("junk before the first entry")
        for _ in range(rng.randint(0, 40)):
            stamp = f"2025-{f + 1:02d}-05 21:{rng.randint(0, 59):02d}:{rng.randint(0, 59):02d},{rng.randint(0, 999):03d}"
            cu = str(rng.randint(1, 3000))
            kind = rng.random()
            if kind < 0.4:
                msg = f"INFO - Email sent to x{cu}@example.com for cu_id {cu}"
            elif kind < 0.6:
                msg = f"ERROR - Failed to send email to x{cu}@example.com for cu_id {cu}: 550 rejected"
            elif kind < 0.75:
                msg = f"WARNING - PDF not found for cu_id {cu}: /data/billing/statements/os_{cu}.pdf"
            else:
                msg = "INFO - Attached PDF: /data/billing/statements/os_1.pdf"
            lines.append(f"{stamp} - {msg}")
            for _ in range(rng.choice([0, 0, 0, 1, 3])):
                lines.append(rng.choice(["Traceback (most recent call last):", "  File x, line 1",
                                         "", "socket.timeout: timed out"]))
            if rng.random() < 0.1:
                lines.append(lines[-1])
        if lines and rng.random() < 0.3:
            lines.append(lines[-1][: rng.randint(1, 15)])
        crlf = rng.random() < 0.4
        for i, line in enumerate(lines, start=1):
            rows.append((name, i, line + ("\r" if crlf else "")))
    return pd.DataFrame(rows, columns=["file_name", "line_no", "line"])


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_text_log_parser_on_generated_logs(spark, seed):
    rng = random.Random(seed)
    lines = generated_text_logs(rng)
    df = spark.createDataFrame(lines, schemas.MAIL_LOG_TEXT)
    for block in (2, 7, TL.BLOCK_LINES):
        got = sorted((tuple(r) for r in TL.ingest_text_log(df, block).collect()), key=repr)
        assert got == brute_force(lines)


def generated_delivery_log(rng: random.Random) -> list[tuple]:
    """Made-up delivery-log rows with many timestamp ties and repeats."""
    base = dt.datetime(2026, 3, 5, 21, 30)
    rows = []
    for _ in range(400):
        run = f"run-2026{rng.randint(1, 3):02d}"
        cu = str(rng.randint(1, 25))
        status = rng.choice(STATUSES)
        ts = base + dt.timedelta(seconds=rng.randint(0, 5))
        recipient = rng.choice([f"c{cu}@example.com", None, f"C{cu}@example.com "])
        code = 202 if status == "sent" else rng.choice([None, 500])
        rows.append((ts, "INFO", run, None, cu, recipient, status, code,
                     f"detail {rng.randint(0, 3)}\nsecond line", ts.strftime("%Y%m%d")))
        if rng.random() < 0.1:
            rows.append(rows[-1])
    return rows


@pytest.mark.parametrize("seed", [7, 8])
@pytest.mark.parametrize("report,sql", [
    (L.latest_status_per_customer, L.LATEST_STATUS_PER_CUSTOMER_SQL),
    (L.run_summary, L.RUN_SUMMARY_SQL),
    (L.resend_candidates, L.RESEND_CANDIDATES_SQL),
    (L.delivery_daily_counts, L.DELIVERY_DAILY_COUNTS_SQL),
    (L.delivery_failures, L.DELIVERY_FAILURES_SQL),
])
def test_log_reports_on_generated_logs(spark, seed, report, sql):
    folder = tempfile.mkdtemp(prefix="billrun-genlog-")
    names = [f.name for f in schemas.DELIVERY_LOG.fields]
    arrow_schema = pa.schema([(n, pa.timestamp("us") if n == "ts" else pa.int32() if n == "status_code"
                               else pa.string()) for n in names])
    rows = [dict(zip(names, r)) for r in generated_delivery_log(random.Random(seed))]
    pq.write_table(pa.Table.from_pylist(rows, schema=arrow_schema), f"{folder}/delivery_log.parquet")
    log = spark.read.schema(schemas.DELIVERY_LOG).parquet(f"{folder}/delivery_log.parquet")
    assert_same(report(log), sql, folder)


def generated_billing(rng: random.Random) -> tuple[list[dict], list[dict]]:
    """Made-up customers and invoices: repeats, nulls, padding variants, a hot customer."""
    groups = ["ECRE", "ECRE", "ECRE", "ecre", "ECRE ", "RESI", None, ""]
    customers = []
    for k in range(60):
        cu = f"{k:>6}" if rng.random() < 0.9 else f"K{k}"
        row = {"cu_id": cu, "num": 1000 + k, "bill_name": f"Name {k}",
               "greeting": rng.choice([None, "", f"G{k}", "Zoë"]),
               "email": rng.choice([None, "", f"c{k}@example.com", f"c{k}@example.com\r\nBcc: x"]),
               "p_grp_code": rng.choice(groups)}
        customers.append(row)
        if rng.random() < 0.1:
            customers.append(dict(row))
        if rng.random() < 0.05:
            customers.append(dict(row, email=f"other{k}@example.com"))
    invoices = []
    ids = [c["cu_id"] for c in customers] + ["     1", "1", None, "999999"]
    for i in range(700):
        cu = "     0" if rng.random() < 0.33 else rng.choice(ids)
        total = rng.choice([None, rng.randint(-5000, 500000) / 100])
        paid = rng.choice([None, 0, total, (total or 0) * 0.25, (total or 0) + 10])
        invoices.append({"inv_id": i, "inv_no": f"INV-{i:012d}",
                         "inv_date": rng.choice([None, dt.date(2026, rng.randint(1, 12), rng.randint(1, 28))]),
                         "inv_cu_id": cu,
                         "inv_total": None if total is None else pa.scalar(total).cast(pa.decimal128(19, 4)).as_py(),
                         "inv_paid": None if paid is None else pa.scalar(float(paid)).cast(pa.decimal128(19, 4), safe=False).as_py()})
        if rng.random() < 0.02:
            invoices.append(dict(invoices[-1]))
    return customers, invoices


@pytest.mark.parametrize("seed", [11, 12])
def test_money_queries_on_generated_billing(spark, seed):
    from billrun.operators import audit as A
    from billrun.operators import balances as B

    customers, invoices = generated_billing(random.Random(seed))
    folder = tempfile.mkdtemp(prefix="billrun-genbill-")
    cust_schema = pa.schema([("cu_id", pa.string()), ("num", pa.int64()), ("bill_name", pa.string()),
                             ("greeting", pa.string()), ("email", pa.string()), ("p_grp_code", pa.string())])
    inv_schema = pa.schema([("inv_id", pa.int64()), ("inv_no", pa.string()), ("inv_date", pa.date32()),
                            ("inv_cu_id", pa.string()), ("inv_total", pa.decimal128(19, 4)),
                            ("inv_paid", pa.decimal128(19, 4))])
    pq.write_table(pa.Table.from_pylist(customers, schema=cust_schema), f"{folder}/bill_customer.parquet")
    pq.write_table(pa.Table.from_pylist(invoices, schema=inv_schema), f"{folder}/inv_head.parquet")
    run = {"run_id": "run-202702-raw", "run_ts": dt.datetime(2027, 2, 5, 21, 30)}
    pq.write_table(pa.Table.from_pylist([run]), f"{folder}/billing_run.parquet")
    cust = spark.read.schema(schemas.BILL_CUSTOMER).parquet(f"{folder}/bill_customer.parquet")
    inv = spark.read.schema(schemas.INV_HEAD).parquet(f"{folder}/inv_head.parquet")
    assert_same(B.balance_due(cust, inv), B.BALANCE_DUE_SQL, folder)
    assert_same(B.agg_balance_due(cust, inv), B.AGG_BALANCE_DUE_SQL, folder)
    assert_same(B.join_invoice_customer(inv, cust), B.JOIN_INVOICE_CUSTOMER_SQL, folder)
    assert_same(B.balance_aging(cust, inv, dt.date(2027, 2, 5)), B.BALANCE_AGING_SQL, folder)
    assert_same(A.orphan_invoices(inv, cust), A.ORPHAN_INVOICES_SQL, folder)
    assert_same(A.balance_by_group(cust, inv), A.BALANCE_BY_GROUP_SQL, folder)
    assert_same(A.duplicate_customer_ids(cust), A.DUPLICATE_CUSTOMER_IDS_SQL, folder)


def generated_statements(rng: random.Random, customers: list[dict]) -> list[dict]:
    """Made-up statement listings: right, wrongly cased, padded, stray and empty files."""
    rows, seen = [], set()
    for c in customers:
        trimmed = c["cu_id"].lstrip(" ")
        name = rng.choice([f"os_{trimmed}.pdf", f"os_{trimmed}.pdf", f"OS_{trimmed}.PDF",
                           f"os_{c['cu_id']}.pdf", f"os_{trimmed} .pdf", f"os_{trimmed}.pdf.tmp",
                           f"~$os_{trimmed}.pdf", None])
        if name is None or name in seen:
            continue
        seen.add(name)
        size = rng.choice([0, 5, 57, 300])
        rows.append({"path": f"file:/data/billing/statements/{name}",
                     "modification_time": dt.datetime(2026, 12, rng.randint(1, 28)),
                     "length": size, "content": bytes(rng.randrange(256) for _ in range(size))})
    return rows


@pytest.mark.parametrize("seed", [21, 22])
def test_matching_queries_on_generated_folders(spark, seed):
    from billrun.operators import balances as B
    from billrun.operators import matching as M
    from billrun.sources.statements import statement_index

    rng = random.Random(seed)
    customers, invoices = generated_billing(rng)
    files = generated_statements(rng, customers)
    folder = tempfile.mkdtemp(prefix="billrun-genmatch-")
    cust_schema = pa.schema([("cu_id", pa.string()), ("num", pa.int64()), ("bill_name", pa.string()),
                             ("greeting", pa.string()), ("email", pa.string()), ("p_grp_code", pa.string())])
    inv_schema = pa.schema([("inv_id", pa.int64()), ("inv_no", pa.string()), ("inv_date", pa.date32()),
                            ("inv_cu_id", pa.string()), ("inv_total", pa.decimal128(19, 4)),
                            ("inv_paid", pa.decimal128(19, 4))])
    file_schema = pa.schema([("path", pa.string()), ("modification_time", pa.timestamp("us")),
                             ("length", pa.int64()), ("content", pa.binary())])
    pq.write_table(pa.Table.from_pylist(customers, schema=cust_schema), f"{folder}/bill_customer.parquet")
    pq.write_table(pa.Table.from_pylist(invoices, schema=inv_schema), f"{folder}/inv_head.parquet")
    pq.write_table(pa.Table.from_pylist(files, schema=file_schema), f"{folder}/statement_file.parquet")
    cust = spark.read.schema(schemas.BILL_CUSTOMER).parquet(f"{folder}/bill_customer.parquet")
    inv = spark.read.schema(schemas.INV_HEAD).parquet(f"{folder}/inv_head.parquet")
    listing = spark.read.schema(schemas.STATEMENT_FILE).parquet(f"{folder}/statement_file.parquet")
    balances = B.balance_due(cust, inv)
    index = statement_index(listing)
    assert_same(index, M.SCAN_STATEMENT_INDEX_SQL, folder)
    assert_same(M.classify_recipients(balances, index), M.CLASSIFY_RECIPIENTS_SQL, folder)
    assert_same(M.semi_join_has_statement(balances, index), M.SEMI_JOIN_HAS_STATEMENT_SQL, folder)
    assert_same(M.anti_join_missing_statement(balances, index), M.ANTI_JOIN_MISSING_STATEMENT_SQL, folder)
    assert_same(M.unclaimed_statements(listing, balances), M.UNCLAIMED_STATEMENTS_SQL, folder)
    assert_same(M.join_statement_content(balances, listing), M.JOIN_STATEMENT_CONTENT_SQL, folder)


def test_invoices_of_one_customer_are_dealt_by_day(spark):
    from decimal import Decimal

    from billrun.operators.disputes import balance_lines
    from tests.test_plans import plan_of

    customers = spark.createDataFrame([("  1", 1, "A", None, "a@example.com", "ECRE")], schemas.BILL_CUSTOMER)
    first = dt.date(2026, 1, 1)
    rows = [(n, f"I{n}", None if n % 41 == 40 else first + dt.timedelta(n % 41), "  1", Decimal(n + 2), Decimal(1)) for n in range(400)]
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        found = balance_lines(customers, spark.createDataFrame(rows, schemas.INV_HEAD))
        plan, lines = plan_of(found).splitlines(), found.collect()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    moved = [line for line, below in zip(plan, plan[1:]) if "Exchange hashpartitioning" in line and "inv_no" in below]
    assert moved and not [line for line in moved if re.search(r"hashpartitioning\((inv_)?cu_id#\d+, \d+\)", line)], "\n".join(plan)
    running, expected = Decimal(0), {}
    for n, _, _, _, total, paid in sorted(rows, key=lambda r: (r[2] or dt.date.max, r[0])):
        expected[n] = running = running + total - paid
    assert {line.inv_id: line.running_balance for line in lines} == expected
