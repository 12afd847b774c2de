"""Matching debtors to statement files and sorting them into pre-send statuses.

A debtor's statement is the file named exactly ``os_{trimmed id}.pdf`` with a
non-zero length.  Decisions use only the file index (names and sizes); bytes
are joined last and only for rows that will be sent.  Joins are on the file
name, so Spark chooses broadcast or shuffle by measured size.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from billrun.functions.ids import statement_file_name, statement_path
from billrun.sources.statements import attach_statements

NO_EMAIL = "no_email"
MISSING_STATEMENT = "missing_statement"
INVALID_HEADER = "invalid_header"
READY = "ready"


def with_file_name(balances: DataFrame) -> DataFrame:
    """Add ``file_name``, the statement file each row's message would attach."""
    return balances.withColumn("file_name", statement_file_name(F.col("cu_id")))


def filter_deliverable(balances: DataFrame) -> DataFrame:
    """Drop rows with a null or empty address or no positive balance, silently."""
    email = F.col("email")
    return balances.where(email.isNotNull() & (email != "") & (F.col("balance_due") > 0))


def semi_join_has_statement(balances: DataFrame, index: DataFrame) -> DataFrame:
    """Rows whose statement file exists, each at most once."""
    named = with_file_name(balances)
    return named.join(index.select("file_name"), "file_name", "left_semi").drop("file_name")


def anti_join_missing_statement(balances: DataFrame, index: DataFrame) -> DataFrame:
    """Rows with no usable statement file, with the path that was expected."""
    named = with_file_name(balances)
    missing = named.join(index.select("file_name"), "file_name", "left_anti")
    return missing.withColumn("expected_path", statement_path(F.col("cu_id"))).drop("file_name")


def join_statement_content(balances: DataFrame, files: DataFrame) -> DataFrame:
    """Each row with its statement's ``file_name`` and bytes; unmatched rows and files drop.

    ``files`` is the statement listing; bytes are read for matched files only.
    """
    joined = attach_statements(with_file_name(balances), files)
    return joined.select(*balances.columns, "file_name", "content")


def has_line_break(text: Column) -> Column:
    """Whether text holds a CR or LF."""
    return text.contains("\r") | text.contains("\n")


def with_statement_flag(rows: DataFrame, index: DataFrame) -> DataFrame:
    """Add ``file_name`` and ``has_statement`` (one flag per row, whatever the file count)."""
    names = index.groupBy("file_name").agg(F.lit(True).alias("has_statement"))
    named = with_file_name(rows)
    flag = F.coalesce(F.col("has_statement"), F.lit(False)).alias("has_statement")
    return named.join(names, "file_name", "left").select(*rows.columns, "file_name", flag)


def pre_send_status(recipient: Column, has_statement: Column) -> Column:
    """The first that applies: no_email, missing_statement, invalid_header, ready."""
    return (
        F.when(recipient.isNull() | (recipient == ""), F.lit(NO_EMAIL))
        .when(~has_statement, F.lit(MISSING_STATEMENT))
        .when(has_line_break(recipient), F.lit(INVALID_HEADER))
        .otherwise(F.lit(READY))
    )


def classify_recipients(balances: DataFrame, index: DataFrame) -> DataFrame:
    """Every debtor row with ``file_name`` and its pre-send ``status``."""
    flagged = with_statement_flag(balances, index)
    status = pre_send_status(F.col("email"), F.col("has_statement"))
    return flagged.select(*balances.columns, "file_name", status.alias("status"))


def ready_rows(balances: DataFrame, index: DataFrame) -> DataFrame:
    """Debtors that would be sent a message: status ``ready``."""
    return classify_recipients(balances, index).where(F.col("status") == READY).drop("status")


def run_readiness_summary(classified: DataFrame) -> DataFrame:
    """Rows, distinct customers and total balance per pre-send status."""
    return classified.groupBy("status").agg(
        F.count(F.lit(1)).alias("rows"),
        F.countDistinct("cu_id").alias("customers"),
        F.sum("balance_due").cast("decimal(38,4)").alias("balance"),
    )


def unclaimed_statements(files: DataFrame, balances: DataFrame) -> DataFrame:
    """Files no debtor's message would use: unmatched names and empty files."""
    listed = files.select("path", "length", "modification_time").withColumn(
        "file_name", F.substring_index(F.col("path"), "/", -1)
    )
    wanted = with_file_name(balances).select("file_name").distinct()
    unmatched = listed.join(wanted, "file_name", "left_anti")
    empty = listed.where(F.col("length") == 0).join(wanted, "file_name", "left_semi")
    return unmatched.unionByName(empty).select("path", "file_name", "length", "modification_time")


# Reference SQL (DuckDB dialect) for the matching queries; tables are views
# under their own names.  "debtors" is the balance query, "idx" the usable
# statement files by name.
_DEBTORS = """
debtors AS (
  SELECT ltrim(c.cu_id, ' ') AS cu_id, c.num, c.bill_name, c.greeting, c.email,
         CAST(SUM(i.inv_total) - SUM(i.inv_paid) AS DECIMAL(30,4)) AS balance_due
  FROM inv_head i JOIN bill_customer c ON i.inv_cu_id = c.cu_id
  WHERE i.inv_total > i.inv_paid AND c.p_grp_code = 'ECRE'
  GROUP BY c.cu_id, c.num, c.bill_name, c.greeting, c.email
  HAVING SUM(i.inv_total) - SUM(i.inv_paid) > 0),
idx AS (
  SELECT DISTINCT regexp_extract(path, '([^/]*)$', 1) AS file_name FROM statement_file
  WHERE length > 0 AND regexp_extract(path, '([^/]*)$', 1) LIKE 'os\\_%.pdf' ESCAPE '\\')
"""

SCAN_STATEMENT_INDEX_SQL = """
SELECT regexp_extract(path, '([^/]*)$', 1) AS file_name, path, length FROM statement_file
WHERE length > 0 AND regexp_extract(path, '([^/]*)$', 1) LIKE 'os\\_%.pdf' ESCAPE '\\'
"""

FILTER_DELIVERABLE_SQL = "WITH" + _DEBTORS + """
SELECT * FROM debtors WHERE email IS NOT NULL AND email <> '' AND balance_due > 0
"""

SEMI_JOIN_HAS_STATEMENT_SQL = "WITH" + _DEBTORS + """
SELECT d.* FROM debtors d WHERE ('os_' || d.cu_id || '.pdf') IN (SELECT file_name FROM idx)
"""

ANTI_JOIN_MISSING_STATEMENT_SQL = "WITH" + _DEBTORS + """
SELECT d.*, '/data/billing/statements/os_' || d.cu_id || '.pdf' AS expected_path
FROM debtors d WHERE ('os_' || d.cu_id || '.pdf') NOT IN (SELECT file_name FROM idx)
"""

CLASSIFY_RECIPIENTS_SQL = "WITH" + _DEBTORS + """
SELECT d.*, 'os_' || d.cu_id || '.pdf' AS file_name,
       CASE WHEN d.email IS NULL OR d.email = '' THEN 'no_email'
            WHEN ('os_' || d.cu_id || '.pdf') NOT IN (SELECT file_name FROM idx) THEN 'missing_statement'
            WHEN contains(d.email, chr(13)) OR contains(d.email, chr(10)) THEN 'invalid_header'
            ELSE 'ready' END AS status
FROM debtors d
"""

INVALID_HEADER_ROWS_SQL = f"""
SELECT cu_id, num, bill_name, greeting, email, balance_due
FROM ({CLASSIFY_RECIPIENTS_SQL}) WHERE status = 'invalid_header'
"""

RUN_READINESS_SUMMARY_SQL = f"""
SELECT status, COUNT(*) AS rows, COUNT(DISTINCT cu_id) AS customers,
       CAST(SUM(balance_due) AS DECIMAL(38,4)) AS balance
FROM ({CLASSIFY_RECIPIENTS_SQL}) GROUP BY status
"""

UNCLAIMED_STATEMENTS_SQL = "WITH" + _DEBTORS + """
SELECT path, regexp_extract(path, '([^/]*)$', 1) AS file_name, length, modification_time
FROM statement_file
WHERE length = 0
   OR regexp_extract(path, '([^/]*)$', 1) NOT IN (SELECT 'os_' || cu_id || '.pdf' FROM debtors)
"""

JOIN_STATEMENT_CONTENT_SQL = "WITH" + _DEBTORS + """
SELECT d.*, regexp_extract(f.path, '([^/]*)$', 1) AS file_name, f.content
FROM debtors d JOIN statement_file f
  ON regexp_extract(f.path, '([^/]*)$', 1) = 'os_' || d.cu_id || '.pdf' AND f.length > 0
"""
