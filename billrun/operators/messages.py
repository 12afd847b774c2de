"""Assembling messages and request bodies from ready debtor rows.

Input rows carry ``cu_id`` (trimmed), ``greeting``, ``balance_due``,
``recipient``, ``file_name`` and the statement ``content``.  Run settings
(sender, company, ...) are plain values and enter the plan as literals.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from billrun.functions import ids, mime
from billrun.functions import render as R
from billrun.functions.encoding import base64_flat, base64_urlsafe, utf8

HTML = "text/html"
PDF = "application/pdf"


def _lit(value) -> Column:
    return F.lit(value).cast("string")


def envelope(settings, recipient: Column, balance: Column) -> Column:
    """Sender, recipient, reply-to and the JSON channel's subject."""
    return F.struct(
        _lit(settings.sender).alias("sender"),
        recipient.alias("recipient"),
        _lit(settings.reply_to).alias("reply_to"),
        R.subject_json(balance, _lit(settings.company), _lit(settings.date_label)).alias("subject"),
    )


def attachments(content: Column, cu_id: Column) -> Column:
    """One attachment: flat base64 content, ``Statement_{id}.pdf``, PDF type."""
    return F.array(
        F.struct(
            base64_flat(content).alias("content"),
            ids.renamed_attachment_name(cu_id).alias("filename"),
            F.lit(PDF).alias("type"),
            F.lit("attachment").alias("disposition"),
        )
    )


def html_body(settings, greeting: Column, balance: Column) -> Column:
    """The JSON channel's HTML body for a debtor row."""
    return R.body_html(greeting, balance, _lit(settings.company))


def json_payload(env: Column, body: Column, atts: Column) -> Column:
    """The mail vendor's request body; a null value's key is left out."""
    def address(value: Column) -> Column:
        return F.when(value.isNotNull(), F.struct(value.alias("email")))

    return F.to_json(
        F.struct(
            address(env["sender"]).alias("from"),
            address(env["reply_to"]).alias("reply_to"),
            env["subject"].alias("subject"),
            F.array(F.struct(F.array(address(env["recipient"])).alias("to"))).alias("personalizations"),
            F.array(F.struct(F.lit(HTML).alias("type"), body.alias("value"))).alias("content"),
            atts.alias("attachments"),
        ),
        {"ignoreNullFields": "true"},
    )


def raw_message(settings, recipient: Column, greeting: Column, balance: Column,
                content: Column, file_name: Column) -> Column:
    """The API channel's MIME message: constant subject, four-decimal balance."""
    return mime.mime_with_attachment(
        _lit(settings.sender),
        recipient,
        R.subject_raw(_lit(settings.company)),
        R.body_raw(greeting, balance),
        content,
        file_name,
    )


def mime_message(settings, recipient: Column, greeting: Column, balance: Column,
                 content: Column, file_name: Column) -> Column:
    """The SMTP channel's MIME message: two-decimal balance and a sign-off."""
    return mime.mime_with_attachment(
        _lit(settings.sender),
        recipient,
        R.subject_mime(_lit(settings.company)),
        R.body_mime(greeting, balance, _lit(settings.company)),
        content,
        file_name,
    )


def raw_payload(message: Column) -> Column:
    """``{"raw": ...}`` holding the URL-safe base64 of the whole message."""
    return F.to_json(F.struct(base64_urlsafe(utf8(message)).alias("raw")))


def payload(settings, recipient: Column, greeting: Column, balance: Column,
            content: Column, file_name: Column, cu_id: Column) -> Column:
    """The channel's stored payload: raw API body, MIME text or JSON body."""
    if settings.channel == "raw":
        return raw_payload(raw_message(settings, recipient, greeting, balance, content, file_name))
    if settings.channel == "mime":
        return mime_message(settings, recipient, greeting, balance, content, file_name)
    if settings.channel == "json":
        env = envelope(settings, recipient, balance)
        return json_payload(env, html_body(settings, greeting, balance), attachments(content, cu_id))
    raise ValueError(f"unknown channel {settings.channel!r}")
