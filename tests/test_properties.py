"""Column functions agree with plain Python on many generated values, odd ones included."""

from __future__ import annotations

import base64
import email
import random
from decimal import Decimal
from email.header import decode_header, make_header

from pyspark.sql import functions as F

from billrun.functions import encoding, ids, mime, money, render

RNG = random.Random(20270205)
ALPHABET = "aZ09 -_.,;:&<>\"'\\/\t\r\n€ëß中😀"


def random_text(max_len: int = 40) -> str:
    return "".join(RNG.choice(ALPHABET) for _ in range(RNG.randint(0, max_len)))


def test_money_matches_python_decimal_formatting(spark):
    values = [Decimal(RNG.randint(-10**12, 10**12)) / Decimal(10**4) for _ in range(400)]
    values += [Decimal("0.005"), Decimal("0.015"), Decimal("-0.0050"), Decimal("99999999.9950")]
    df = spark.createDataFrame([(v,) for v in values], "b decimal(30,4)")
    rows = df.select("b", money.round_2dp(F.col("b")).alias("m"),
                     money.format_money_raw(F.col("b")).alias("r")).collect()
    for r in rows:
        expected = f"{r.b:.2f}"
        # Python keeps a minus sign on a zero that rounds from a negative; exact decimals do not
        assert r.m == (expected[1:] if expected == "-0.00" else expected)
        assert r.r == f"{r.b:.4f}"


def test_base64_forms_match_python(spark):
    blobs = [bytes(RNG.randrange(256) for _ in range(RNG.choice([0, 1, 2, 3, 56, 57, 58, 114, 300])))
             for _ in range(200)]
    df = spark.createDataFrame([(b,) for b in blobs], "c binary")
    rows = df.select("c", encoding.base64_flat(F.col("c")).alias("f"),
                     encoding.base64_mime(F.col("c")).alias("m"),
                     encoding.base64_urlsafe(F.col("c")).alias("u")).collect()
    for r in rows:
        raw = bytes(r.c)
        flat = base64.b64encode(raw).decode()
        assert r.f == flat
        assert r.u == base64.urlsafe_b64encode(raw).decode()
        assert r.m == "\r\n".join(flat[i:i + 76] for i in range(0, len(flat), 76))


def test_escape_trim_and_header_values_match_python(spark):
    texts = [random_text() for _ in range(300)] + ["", "   ", " \t x ", "A & B <Ltd>"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    rows = df.select(
        "t",
        render.html_escape(F.col("t")).alias("h"),
        ids.trim_customer_id(F.col("t")).alias("trimmed"),
        mime.header_value(F.col("t")).alias("hv"),
    ).collect()
    for r in rows:
        assert r.h == r.t.replace("&", "&amp;").replace("<", "&lt;").replace(">", "&gt;")
        assert r.trimmed == r.t.lstrip(" ")
        msg = email.message_from_string(f"Subject: {r.hv}\r\n\r\nx")
        got = str(make_header(decode_header(msg["Subject"]))) if r.hv else ""
        if r.hv == r.t:  # printable ASCII is written as is; the parser drops leading blanks
            assert got == r.t.lstrip(" \t")
        else:  # anything else is encoded words and comes back exactly
            assert got == r.t
            assert all(len(word) <= 75 for word in r.hv.split())
