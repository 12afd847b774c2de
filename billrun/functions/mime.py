"""MIME messages built as Spark string expressions.

Each message is text concatenated from its headers and base64-encoded parts.
The boundary is fixed and starts with ``=_``, which cannot occur in base64, so
no part can contain it.  Every part body is base64, so any text, including
non-ASCII greetings, passes unchanged.  Header values with characters outside
printable ASCII become RFC 2047 encoded words.  Header values holding CR or LF
must be rejected before this step (see ``operators.matching``).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from billrun.functions.encoding import base64_flat, base64_mime, utf8

BOUNDARY = "=_billrun_part_boundary_7f3a"
CRLF = "\r\n"


def header_value(text: Column) -> Column:
    """Printable ASCII as is; anything else (line breaks included) as RFC 2047 ``B``
    encoded words, one on each line.

    A word may have 75 characters and must hold whole characters of the text, of which
    11 take at most 44 bytes.
    """
    parts = F.regexp_extract_all(text, F.lit(r"(?s).{1,11}"), F.lit(0))
    words = F.transform(parts, lambda part: F.concat(F.lit("=?utf-8?b?"), base64_flat(utf8(part)), F.lit("?=")))
    return F.when(text.rlike(r"^[\x20-\x7e]*\z"), text).otherwise(F.array_join(words, CRLF + " "))


def filename_param(name: Column) -> Column:
    """``filename="..."`` for plain names; RFC 2231 ``filename*=utf-8''...`` for
    names with quotes, backslashes or characters outside printable ASCII."""
    plain = name.rlike(r'^[\x20-\x7e]*\z') & ~name.contains('"') & ~name.contains("\\")
    encoded = F.replace(F.url_encode(name), F.lit("+"), F.lit("%20"))
    return F.when(plain, F.concat(F.lit('filename="'), name, F.lit('"'))).otherwise(
        F.concat(F.lit("filename*=utf-8''"), encoded)
    )


def _headers(sender: Column, recipient: Column, subject: Column) -> list[Column]:
    return [
        F.lit("MIME-Version: 1.0" + CRLF + "To: "),
        header_value(recipient),
        F.lit(CRLF + "From: "),
        header_value(sender),
        F.lit(CRLF + "Subject: "),
        header_value(subject),
        F.lit(CRLF),
    ]


def _text_part(body: Column) -> list[Column]:
    return [
        F.lit(
            'Content-Type: text/plain; charset="utf-8"' + CRLF
            + "Content-Transfer-Encoding: base64" + CRLF + CRLF
        ),
        base64_mime(utf8(body)),
        F.lit(CRLF),
    ]


def mime_with_attachment(
    sender: Column,
    recipient: Column,
    subject: Column,
    body: Column,
    content: Column,
    filename: Column,
    content_type: str = "application/octet-stream",
) -> Column:
    """multipart/mixed: one text/plain part and one attached file."""
    return F.concat(
        *_headers(sender, recipient, subject),
        F.lit(f'Content-Type: multipart/mixed; boundary="{BOUNDARY}"' + CRLF + CRLF),
        F.lit(f"--{BOUNDARY}" + CRLF),
        *_text_part(body),
        F.lit(f"--{BOUNDARY}" + CRLF),
        F.lit(f"Content-Type: {content_type}" + CRLF + "Content-Transfer-Encoding: base64" + CRLF),
        F.lit("Content-Disposition: attachment; "),
        filename_param(filename),
        F.lit(CRLF + CRLF),
        base64_mime(content),
        F.lit(CRLF + f"--{BOUNDARY}--" + CRLF),
    )


def mime_text(sender: Column, recipient: Column, subject: Column, body: Column) -> Column:
    """A single-part text/plain message with no attachment."""
    return F.concat(*_headers(sender, recipient, subject), *_text_part(body))
