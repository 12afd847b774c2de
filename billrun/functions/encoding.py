"""Base64 forms used by the channels.

Spark's ``base64`` may wrap its output at 76 characters depending on
``spark.sql.chunkBase64String.enabled``.  These expressions strip any wrapping
first and re-wrap only where wanted, so results never depend on that setting.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MIME_LINE = 76


def base64_flat(data: Column) -> Column:
    """Standard base64 on one line, ``=`` padding kept."""
    return F.translate(F.base64(data), "\r\n", "")


def base64_mime(data: Column) -> Column:
    """Standard base64 in 76-character lines joined by CR LF, none after the last."""
    return F.regexp_replace(base64_flat(data), f"(.{{{MIME_LINE}}})(?=.)", "$1\r\n")


def base64_urlsafe(data: Column) -> Column:
    """URL-safe base64 (``-`` and ``_``) on one line, ``=`` padding kept."""
    return F.translate(F.base64(data), "+/\r\n", "-_")


def utf8(text: Column) -> Column:
    """Text as UTF-8 bytes."""
    return F.encode(text, "UTF-8")


# Reference SQL (DuckDB dialect): DuckDB's to_base64 never wraps.
ENCODE_ATTACHMENT_FLAT_SQL = "SELECT path, to_base64(content) AS encoded FROM statement_file"

ENCODE_ATTACHMENT_MIME_SQL = """
SELECT path,
       rtrim(regexp_replace(to_base64(content), '(.{76})', '\\1' || chr(13) || chr(10), 'g'),
             chr(13) || chr(10)) AS encoded
FROM statement_file
"""

ENCODE_MESSAGE_URLSAFE_SQL = """
SELECT path, replace(replace(to_base64(content), '+', '-'), '/', '_') AS encoded FROM statement_file
"""
