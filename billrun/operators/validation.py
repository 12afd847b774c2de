"""Checking outbox payloads before anything is sent.

Each payload is decoded the way its receiver would decode it (URL-safe base64
inside JSON for the raw API, JSON for the vendor API, MIME text for SMTP) and
compared with what the row should carry: recipient, subject, body and the
statement's bytes.  Decoding needs Python's ``email`` and ``json`` parsers,
so it runs in ``mapInPandas`` over Arrow batches, one Spark task per
partition; the expected values are computed by Spark beforehand, and the
statement is compared by its SHA-256, so file bytes never cross into Python.
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from billrun.functions import render as R

RESULT = T.StructType([
    T.StructField("message_id", T.StringType()),
    T.StructField("run_id", T.StringType()),
    T.StructField("channel", T.StringType()),
    T.StructField("cu_id", T.StringType()),
    T.StructField("ok", T.BooleanType()),
    T.StructField("problem", T.StringType()),
])


def _decode_mime(message_bytes: bytes):
    import email
    from email.header import decode_header, make_header

    msg = email.message_from_bytes(message_bytes)
    to, subject = (str(make_header(decode_header(msg.get(name, "")))) for name in ("To", "Subject"))
    body, attachment, attachments = None, None, 0
    for part in msg.walk():
        if part.is_multipart():
            continue
        if part.get_content_disposition() == "attachment":
            attachments += 1
            attachment = part.get_payload(decode=True)
        elif part.get_content_type() == "text/plain" and body is None:
            body = part.get_payload(decode=True).decode(part.get_content_charset() or "utf-8")
    return to, subject, body, attachment if attachments == 1 else None


def _decode_json(payload: str):
    import base64
    import json

    data = json.loads(payload)
    to = data["personalizations"][0]["to"][0]["email"]
    body = data["content"][0]["value"]
    atts = data.get("attachments") or []
    attachment = base64.b64decode(atts[0]["content"], validate=True) if len(atts) == 1 else None
    return to, data["subject"], body, attachment


def decode_payload(channel: str, payload: str):
    """``(recipient, subject, body, attachment bytes)`` as the receiver would read them."""
    import base64
    import json

    if channel == "raw":
        raw = json.loads(payload)["raw"]
        return _decode_mime(base64.urlsafe_b64decode(raw.encode("ascii")))
    if channel == "mime":
        return _decode_mime(payload.encode("utf-8"))
    if channel == "json":
        return _decode_json(payload)
    raise ValueError(f"unknown channel {channel!r}")


def check_row(channel, payload, recipient, subject, body, content_sha256) -> str | None:
    """The first part that differs, or None when the payload is right."""
    import hashlib

    try:
        got_to, got_subject, got_body, got_attachment = decode_payload(channel, payload)
    except Exception:  # any decoding failure is reported as such
        return "decode"
    # Headers cannot keep white space around an address; JSON can.
    if got_to != recipient if channel == "json" else (got_to or "").strip() != (recipient or "").strip():
        return "recipient"
    if got_subject != subject:
        return "subject"
    if got_body != body:
        return "body"
    if got_attachment is None or hashlib.sha256(bytes(got_attachment)).hexdigest() != content_sha256:
        return "attachment"
    return None


def _check_batches(batches: Iterator) -> Iterator:
    import pandas as pd

    for pdf in batches:
        problems = [
            check_row(ch, pl, rc, sj, bd, ct)
            for ch, pl, rc, sj, bd, ct in zip(
                pdf["channel"], pdf["payload"], pdf["recipient"],
                pdf["exp_subject"], pdf["exp_body"], pdf["content_sha256"],
            )
        ]
        yield pd.DataFrame({
            "message_id": pdf["message_id"],
            "run_id": pdf["run_id"],
            "channel": pdf["channel"],
            "cu_id": pdf["cu_id"],
            "ok": [p is None for p in problems],
            "problem": problems,
        })


def validate_payloads(rows: DataFrame) -> DataFrame:
    """Check rows of ``message_id, run_id, channel, cu_id, recipient, payload,
    exp_subject, exp_body, content_sha256``; return ``ok`` and ``problem`` per row."""
    cols = ["message_id", "run_id", "channel", "cu_id", "recipient", "payload",
            "exp_subject", "exp_body", "content_sha256"]
    return rows.select(*cols).mapInPandas(_check_batches, RESULT)


def expected_message(manifest: DataFrame, settings) -> DataFrame:
    """``message_id, file_name, exp_subject, exp_body`` a run's messages should carry."""
    company, greeting, balance = F.lit(settings.company), F.col("greeting"), F.col("balance_due")
    if settings.channel == "raw":
        subject, body = R.subject_raw(company), R.body_raw(greeting, balance)
    elif settings.channel == "mime":
        subject, body = R.subject_mime(company), R.body_mime(greeting, balance, company)
    else:
        subject = R.subject_json(balance, company, F.lit(settings.date_label))
        body = R.body_html(greeting, balance, company)
    return manifest.select(
        "message_id", "file_name", subject.alias("exp_subject"), body.alias("exp_body")
    )
