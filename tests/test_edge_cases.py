"""Hand-written rows for the rules balances, matching and formatting must keep."""

from __future__ import annotations

import base64
from decimal import Decimal as D

from pyspark.sql import functions as F

from billrun import schemas
from billrun.functions import encoding, money, render
from billrun.operators import balances as B
from billrun.operators import matching as M
from billrun.sources.statements import statement_index


def customers(spark, rows):
    full = [(cu, num, f"Name {num}", greet, email, grp) for cu, num, greet, email, grp in rows]
    return spark.createDataFrame(full, schemas.BILL_CUSTOMER)


def invoices(spark, rows):
    full = [(i, f"INV-{i:012d}", None, cu, None if t is None else D(t), None if p is None else D(p))
            for i, (cu, t, p) in enumerate(rows)]
    return spark.createDataFrame(full, schemas.INV_HEAD)


def balances_of(spark, cust_rows, inv_rows, **kw):
    out = B.balance_due(customers(spark, cust_rows), invoices(spark, inv_rows), **kw)
    return sorted((r.cu_id, r.email, r.balance_due) for r in out.collect())


ONE = [("   7", 1, "Ann", "a@example.com", "ECRE")]


def test_part_paid_sums_open_amounts(spark):
    assert balances_of(spark, ONE, [("   7", "100", "40"), ("   7", "50", "0")]) == [
        ("7", "a@example.com", D("110.0000"))]


def test_settled_gives_no_row(spark):
    assert balances_of(spark, ONE, [("   7", "100", "100")]) == []


def test_credit_is_not_netted(spark):
    assert balances_of(spark, ONE, [("   7", "100", "0"), ("   7", "50", "80")]) == [
        ("7", "a@example.com", D("100.0000"))]


def test_null_payment_drops_the_invoice(spark):
    assert balances_of(spark, ONE, [("   7", "100", None), ("   7", "20", "5")]) == [
        ("7", "a@example.com", D("15.0000"))]


def test_negative_amounts_count_when_open(spark):
    assert balances_of(spark, ONE, [("   7", "-10", "-30")]) == [("7", "a@example.com", D("20.0000"))]


def test_unknown_null_and_differently_padded_ids_do_not_join(spark):
    rows = [("7", "10", "0"), (None, "10", "0"), ("  99", "10", "0")]
    assert balances_of(spark, ONE, rows) == []


def test_identical_duplicate_customer_doubles(spark):
    cust = ONE + ONE
    assert balances_of(spark, cust, [("   7", "10", "0")]) == [("7", "a@example.com", D("20.0000"))]


def test_duplicate_with_other_address_gives_two_rows(spark):
    cust = ONE + [("   7", 1, "Ann", "b@example.com", "ECRE")]
    assert balances_of(spark, cust, [("   7", "10", "0")]) == [
        ("7", "a@example.com", D("10.0000")), ("7", "b@example.com", D("10.0000"))]


def test_group_is_exact_unless_a_collation_is_asked_for(spark):
    cust = [("   7", 1, "Ann", "a@example.com", "ecre ")]
    inv = [("   7", "10", "0")]
    assert balances_of(spark, cust, inv) == []
    assert balances_of(spark, cust, inv, collation="UTF8_LCASE_RTRIM") == [
        ("7", "a@example.com", D("10.0000"))]


def test_trimmed_and_stored_orders_differ(spark):
    cust = [(cu, n, "G", "x@example.com", "ECRE") for n, cu in enumerate(["  2", "  9", " 10", "100"])]
    inv = [(cu, "5", "0") for cu, *_ in cust]
    debtors = B.debtor_balances(customers(spark, cust), invoices(spark, inv))
    trimmed = [r.cu_id for r in B.top_n(debtors, 3, F.col("cu_id")).collect()]
    stored = [r.cu_id for r in B.top_n(debtors, 3, F.col("stored_id")).collect()]
    assert trimmed == ["10", "100", "2"]
    assert stored == ["2", "9", "10"]


def test_money_rounds_half_to_even_without_separators(spark):
    vals = ["10.125", "1234.135", "5", "0.004", "1234567.5", "2.675"]
    df = spark.createDataFrame([(D(v),) for v in vals], "b decimal(30,4)")
    got = [r[0] for r in df.select(money.format_money_2dp(F.col("b"))).collect()]
    assert got == ["$10.12", "$1234.14", "$5.00", "$0.00", "$1234567.50", "$2.68"]
    raw = [r[0] for r in df.select(money.format_money_raw(F.col("b"))).collect()]
    assert raw == ["10.1250", "1234.1350", "5.0000", "0.0040", "1234567.5000", "2.6750"]


def test_python_rounding_agrees(spark):
    vals = [D("10.125"), D("1234.135"), D("0.005"), D("0.015"), D("2.675")]
    df = spark.createDataFrame([(v,) for v in vals], "b decimal(30,4)")
    got = [r[0] for r in df.select(money.round_2dp(F.col("b"))).collect()]
    assert got == [f"{v:.2f}" for v in vals]


def test_null_greeting_and_markup(spark):
    df = spark.createDataFrame([(None,), ("A & B <Ltd>",), ("",)], "g string")
    bal = F.lit(D("1.5")).cast("decimal(30,4)")
    rows = df.select(render.body_html(F.col("g"), bal, F.lit("Co")).alias("h"),
                     render.body_raw(F.col("g"), bal).alias("r")).collect()
    assert rows[0].h.startswith("<p>Dear Customer</p>")
    assert rows[1].h.startswith("<p>Dear A &amp; B &lt;Ltd&gt;</p>")
    assert rows[1].r.startswith("Dear A & B <Ltd>,")
    assert rows[2].r.startswith("Dear ,")


def test_base64_line_widths_do_not_depend_on_session_setting(spark):
    data = [(bytes(range(57)),), (bytes(range(60)),), (b"",)]
    df = spark.createDataFrame(data, "c binary")
    for setting in ("true", "false"):
        spark.conf.set("spark.sql.chunkBase64String.enabled", setting)
        rows = df.select(encoding.base64_mime(F.col("c")).alias("m"),
                         encoding.base64_flat(F.col("c")).alias("f"),
                         encoding.base64_urlsafe(F.col("c")).alias("u")).collect()
        assert [r.m.count("\r\n") for r in rows] == [0, 1, 0]
        assert all("\r" not in r.f and "\n" not in r.f for r in rows)
        for (raw,), r in zip(data, rows):
            assert base64.b64decode(r.m.replace("\r\n", "")) == raw
            assert base64.b64decode(r.f) == raw
            assert base64.urlsafe_b64decode(r.u) == raw
            assert r.u == base64.urlsafe_b64encode(raw).decode()
    spark.conf.unset("spark.sql.chunkBase64String.enabled")


def test_status_order_and_zero_byte_files(spark):
    # addresses made up for the test, one of them a header-injection attempt
    bal = spark.createDataFrame(
        [("1", None, D("1")), ("2", "", D("1")), ("3", "a\r\nBcc: x@example.com", D("1")),
         ("4", "d@example.com", D("1")), ("5", "e@example.com", D("1")),
         ("6", "   ", D("1"))],
        "cu_id string, email string, balance_due decimal(30,4)")
    files = spark.createDataFrame(
        [(f"file:/s/os_{i}.pdf", None, n, b"x" * n) for i, n in [(1, 0), (3, 5), (4, 5), (6, 5)]]
        + [("file:/s/OS_5.PDF", None, 5, b"xxxxx")],
        schemas.STATEMENT_FILE)
    got = {r.cu_id: r.status for r in M.classify_recipients(bal, statement_index(files)).collect()}
    assert got == {"1": "no_email", "2": "no_email", "3": "invalid_header", "4": "ready",
                   "5": "missing_statement", "6": "ready"}


def test_statement_name_pattern(spark):
    names = ["os_7.pdf", "OS_7.PDF", "os_7.PDF", "os_7.pdf.tmp", "~$os_7.pdf", "os_  7.pdf",
             "os_7 .pdf", "os_.pdf", "os_pdf", "Thumbs.db"]
    files = spark.createDataFrame([(f"file:/d/{n}", None, 3, b"abc") for n in names],
                                  schemas.STATEMENT_FILE)
    got = sorted(r.file_name for r in statement_index(files).collect())
    assert got == sorted(["os_7.pdf", "os_  7.pdf", "os_7 .pdf", "os_.pdf"])
