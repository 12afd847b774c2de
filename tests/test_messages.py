"""Payloads parse back, with Python's own parsers, to values computed in Python."""

from __future__ import annotations

import base64
import email
import json
from decimal import Decimal
from email.header import decode_header, make_header

import pytest

from billrun.plans import jobs
from tests.conftest import store

FOLDER = "sf0.01"


def python_2dp(balance: Decimal) -> str:
    return f"{balance:.2f}"


def html_escape(text: str) -> str:
    return text.replace("&", "&amp;").replace("<", "&lt;").replace(">", "&gt;")


@pytest.fixture(scope="module")
def expected(spark):
    """Per (cu_id, email): greeting, balance and statement bytes, from plain rows."""
    content = {r.file_name: bytes(r.content)
               for r in jobs.scan_statement_content(spark, store(FOLDER)).collect()}
    rows = {}
    for r in jobs.classify_recipients(spark, store(FOLDER)).collect():
        if r.status == "ready":
            rows[(r.cu_id, r.email)] = (r.greeting, r.balance_due, content[r.file_name])
    runs = {r.run_id: r for r in jobs.read_table(spark, store(FOLDER), "billing_run").collect()}
    return rows, runs


def parse_mime(data: bytes):
    msg = email.message_from_bytes(data)
    parts = [p for p in msg.walk() if not p.is_multipart()]
    text = [p for p in parts if p.get_content_type() == "text/plain"]
    atts = [p for p in parts if p.get_content_disposition() == "attachment"]
    assert len(text) == 1 and len(atts) == 1
    return {
        "to": msg["To"],
        "from": msg["From"],
        "subject": str(make_header(decode_header(msg["Subject"]))),
        "body": text[0].get_payload(decode=True).decode("utf-8"),
        "att_type": atts[0].get_content_type(),
        "att_name": atts[0].get_filename(),
        "att": atts[0].get_payload(decode=True),
    }


def test_raw_payloads(spark, expected):
    rows, runs = expected
    run = runs["run-202702-raw"]
    df = jobs.build_raw_payload(spark, store(FOLDER))
    got = df.collect()
    assert len(got) == len(rows)
    for r in got:
        greeting, balance, content = rows[(r.cu_id, r.email)]
        raw = json.loads(r.payload)
        assert list(raw) == ["raw"] and "\n" not in raw["raw"]
        m = parse_mime(base64.urlsafe_b64decode(raw["raw"]))
        assert m["to"].strip() == r.email.strip()
        assert m["from"] == run.sender
        assert m["subject"] == f"Your Invoice from {run.company}"
        g = "Customer" if greeting is None else greeting
        assert m["body"] == (f"Dear {g},\n\nPlease find attached your invoice. "
                             f"Your current balance due is {balance}.\n\nThank you.")
        assert m["att_type"] == "application/octet-stream"
        assert m["att_name"] == f"os_{r.cu_id}.pdf"
        assert m["att"] == content


def test_mime_outbox(spark, expected):
    rows, runs = expected
    run = runs["run-202702-mime"]
    got = jobs.build_outbox_mime(spark, store(FOLDER)).collect()
    assert len(got) == len(rows)
    for r in got:
        (greeting, balance, content), = [v for k, v in rows.items()
                                         if k[0] == r.cu_id and k[1] == r.recipient]
        m = parse_mime(r.payload.encode("utf-8"))
        g = "Customer" if greeting is None else greeting
        assert m["subject"] == f"Invoice from {run.company}"
        assert m["body"] == (f"{g},\n\nPlease find attached your invoice. Your current balance due"
                             f" is ${python_2dp(balance)}.\n\nThank you,\n{run.company} Team")
        assert m["att"] == content
        assert r.channel == "mime" and r.run_id == "run-202702-mime"


def test_json_outbox(spark, expected):
    rows, runs = expected
    run = runs["run-202702-json"]
    got = jobs.build_outbox_json(spark, store(FOLDER)).collect()
    assert len(got) == len(rows)
    for r in got:
        (greeting, balance, content), = [v for k, v in rows.items()
                                         if k[0] == r.cu_id and k[1] == r.recipient]
        p = json.loads(r.payload)
        m = python_2dp(balance)
        g = html_escape("Customer" if greeting is None else greeting)
        assert p["from"] == {"email": run.sender}
        assert p["reply_to"] == {"email": run.reply_to}
        assert p["subject"] == f"{run.company} Statement {run.date_label} – Balance Due ${m}"
        assert p["personalizations"] == [{"to": [{"email": r.recipient}]}]
        assert p["content"] == [{"type": "text/html", "value":
                                 f"<p>Dear {g}</p><p>Your {run.company} statement balance is "
                                 f"<strong>${m}</strong>. Please see your invoice attached.</p>"}]
        (att,) = p["attachments"]
        assert base64.b64decode(att["content"]) == content
        assert att["filename"] == f"Statement_{r.cu_id}.pdf"
        assert (att["type"], att["disposition"]) == ("application/pdf", "attachment")


def test_mime_text_smoke_messages(spark):
    for r in jobs.build_mime_text(spark, store("sf0.001")).collect():
        msg = email.message_from_string(r.message)
        assert not msg.is_multipart()
        assert msg["To"] == "billing-test@example.com" and msg["Subject"] == "Test Invoice"
        assert msg.get_payload(decode=True).decode() == f"Test message for {r.run_id}"


def test_validator_accepts_every_payload(spark):
    bad = jobs.validate_outbox_payloads(spark, store(FOLDER)).where("NOT ok").count()
    assert bad == 0


def test_validator_flags_a_tampered_payload():
    import hashlib

    from billrun.operators.validation import check_row

    def sha(data: bytes) -> str:
        return hashlib.sha256(data).hexdigest()

    assert check_row("json", "{not json", "a@example.com", "s", "b", sha(b"x")) == "decode"
    payload = json.dumps({"personalizations": [{"to": [{"email": "a@example.com"}]}],
                          "subject": "s", "content": [{"type": "text/html", "value": "b"}],
                          "attachments": [{"content": base64.b64encode(b"y").decode()}]})
    assert check_row("json", payload, "a@example.com", "s", "b", sha(b"x")) == "attachment"
    assert check_row("json", payload, "z@example.com", "s", "b", sha(b"y")) == "recipient"
    assert check_row("json", payload, "a@example.com", "t", "b", sha(b"y")) == "subject"
    assert check_row("json", payload, "a@example.com", "s", "b", sha(b"y")) is None


def test_message_ids_stable_and_distinct(spark):
    a = jobs.assign_message_id(spark, store(FOLDER)).collect()
    b = jobs.assign_message_id(spark, store(FOLDER)).collect()
    def key(r):
        return (r.run_id, r.cu_id, r.num, r.bill_name, r.greeting, r.email)

    assert {key(r): r.message_id for r in a} == {key(r): r.message_id for r in b}
    assert len({r.message_id for r in a}) == len(a)
    assert all(r.message_id for r in a)


def test_odd_subjects_and_file_names_parse_back(spark):
    from pyspark.sql import functions as F

    from billrun.functions import mime

    # names and subjects made up for the test
    cases = [("Invoice from Acme\r\n", 'os_AB"1.pdf'), ("Zoë – Statement", "os_Zoë 7.pdf"),
             ("Plain subject", "os_7.pdf"), ("Tab\tin subject", "os_back\\slash.pdf")]
    df = spark.createDataFrame(cases, "subject string, name string")
    built = df.select(
        "subject", "name",
        mime.mime_with_attachment(F.lit("s@example.com"), F.lit("r@example.com"), F.col("subject"),
                                  F.lit("body"), F.lit(b"%PDF").cast("binary"), F.col("name"))
        .alias("m"),
    ).collect()
    for r in built:
        msg = email.message_from_string(r.m)
        assert msg.is_multipart()
        assert str(make_header(decode_header(msg["Subject"]))) == r.subject
        (att,) = [p for p in msg.walk() if p.get_content_disposition() == "attachment"]
        assert att.get_filename() == r.name
        assert att.get_payload(decode=True) == b"%PDF"


def test_structured_messages_hold_their_values(spark, expected):
    rows, runs = expected
    run, folder = runs["run-202702-json"], store(FOLDER)

    def envelope(email_, balance):
        subject = f"{run.company} Statement {run.date_label} – Balance Due ${python_2dp(balance)}"
        return run.sender, email_, run.reply_to, subject

    def attachment(cu_id, content):
        return [(base64.b64encode(content).decode(), f"Statement_{cu_id}.pdf", "application/pdf", "attachment")]

    want = {k: (envelope(k[1], balance), attachment(k[0], content), greeting, balance) for k, (greeting, balance, content) in rows.items()}
    envelopes = jobs.build_envelope(spark, folder).collect()
    attachments = jobs.build_attachment(spark, folder).collect()
    assert len(envelopes) == len(attachments) == len(rows)
    assert all(tuple(r.envelope) == want[r.cu_id, r.email][0] for r in envelopes)
    assert all([tuple(a) for a in r.attachments] == want[r.cu_id, r.email][1] for r in attachments)
    messages = jobs.build_message_table(spark, folder).collect()
    assert len(messages) == len(rows) and {r.body_type for r in messages} == {"text/html"}
    for r in messages:
        env, atts, greeting, balance = want[r.cu_id, r.envelope.recipient]
        assert tuple(r.envelope) == env and [tuple(a) for a in r.attachments] == atts
        name = html_escape("Customer" if greeting is None else greeting)
        assert r.body == (f"<p>Dear {name}</p><p>Your {run.company} statement balance is <strong>${python_2dp(balance)}</strong>. "
                          "Please see your invoice attached.</p>")


def test_addresses_with_any_letters_parse_back_and_validate(spark):
    import hashlib

    from pyspark.sql import functions as F

    from billrun.functions import mime
    from billrun.operators.messages import raw_payload
    from billrun.operators.validation import check_row

    # addresses made up for the test
    cases = ["jürgen@example.com", "Zoë Müller <zoë@bücher.example>", "plain@example.com", "名前" * 30 + "@example.com", "a@example.com; b@example.com"]
    message = mime.mime_with_attachment(F.col("a"), F.col("a"), F.lit("s"), F.lit("b"), F.lit(b"%PDF").cast("binary"), F.lit("os_1.pdf"))
    built = spark.createDataFrame([(c,) for c in cases], "a string").select("a", message.alias("mime"), raw_payload(message).alias("raw")).collect()
    digest = hashlib.sha256(b"%PDF").hexdigest()
    for r in built:
        msg = email.message_from_string(r.mime)
        assert [str(make_header(decode_header(msg[name]))) for name in ("To", "From")] == [r.a, r.a]
        assert r.mime.partition("\r\n\r\n")[0].isascii()
        for channel in ("mime", "raw"):
            assert check_row(channel, r[channel], r.a, "s", "b", digest) is None
            assert check_row(channel, r[channel], "other@example.com", "s", "b", digest) == "recipient"
    # bytes that are no text in the header, made up for the test
    assert check_row("mime", "To: j\udcfcrgen@example.com\r\nSubject: s\r\n\r\nb", "jürgen@example.com", "s", "b", digest) is not None
