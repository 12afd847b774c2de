"""Customer ids, statement file names and message ids."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

STATEMENT_FOLDER = "/data/billing/statements"


def trim_customer_id(stored_id: Column) -> Column:
    """Strip leading U+0020 spaces only; tabs, inner and trailing spaces stay."""
    return F.ltrim(stored_id)


def statement_file_name(trimmed_id: Column) -> Column:
    """``os_{id}.pdf``, the statement file a customer's message attaches."""
    return F.concat(F.lit("os_"), trimmed_id, F.lit(".pdf"))


def statement_path(trimmed_id: Column, folder: str = STATEMENT_FOLDER) -> Column:
    """Full expected path of a customer's statement file."""
    return F.concat(F.lit(folder.rstrip("/") + "/"), statement_file_name(trimmed_id))


def renamed_attachment_name(trimmed_id: Column) -> Column:
    """``Statement_{id}.pdf``, the name the JSON channel gives the attachment."""
    return F.concat(F.lit("Statement_"), trimmed_id, F.lit(".pdf"))


def message_id(*cols: Column) -> Column:
    """A stable 32-hex id determined by the given values alone.

    The values are serialised as one JSON object (a null field is left out, so
    null and empty text differ) and hashed with SHA-256; the first 128 bits
    are kept.  The same run, channel and customer row always get the same id.
    """
    packed = F.to_json(F.struct(*[c.alias(f"k{i}") for i, c in enumerate(cols)]), {"ignoreNullFields": "true"})
    return F.substring(F.sha2(packed, 256), 1, 32)


# Reference SQL (DuckDB dialect) for the id and name queries.
STATEMENT_PATH_SQL = """
SELECT ltrim(cu_id, ' ') AS cu_id, 'os_' || ltrim(cu_id, ' ') || '.pdf' AS file_name,
       '/data/billing/statements/os_' || ltrim(cu_id, ' ') || '.pdf' AS path
FROM bill_customer
"""

ATTACHMENT_NAME_SQL = """
SELECT ltrim(cu_id, ' ') AS cu_id, 'os_' || ltrim(cu_id, ' ') || '.pdf' AS file_attachment_name,
       'Statement_' || ltrim(cu_id, ' ') || '.pdf' AS renamed_attachment_name
FROM bill_customer
"""

LOG_DAY_KEY_SQL = "SELECT run_id, strftime(run_ts, '%Y%m%d') AS log_day FROM billing_run"
