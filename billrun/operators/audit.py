"""Data-quality and money reports over the customer and invoice tables.

Every report that reads invoices aggregates them per stored id first (a
partial aggregate on each task), so a customer holding a large share of all
invoices is combined before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from billrun import schemas
from billrun.operators.balances import filter_open_invoices
from billrun.operators.skew import salted_join


def duplicate_customer_ids(customers: DataFrame) -> DataFrame:
    """Stored ids held by more than one row, and whether the copies are identical."""
    cols = [f.name for f in schemas.BILL_CUSTOMER.fields]
    per_row = customers.groupBy(*cols).agg(F.count(F.lit(1)).alias("copies"))
    per_id = per_row.groupBy("cu_id").agg(
        F.sum("copies").alias("row_count"), F.count(F.lit(1)).alias("distinct_rows")
    )
    return per_id.where(F.col("row_count") > 1).select(
        "cu_id", "row_count", "distinct_rows", (F.col("distinct_rows") == 1).alias("identical")
    )


def orphan_invoices(invoices: DataFrame, customers: DataFrame) -> DataFrame:
    """Invoices whose id matches no stored customer id, with the reason.

    ``null_id``; ``padding`` when the id matches a customer id once spaces are
    trimmed from both ends of both; else ``unknown``.  The set of unmatched ids
    is found from counts per id first, and invoices are matched to it with a
    salted join, so the hot ids never meet a join whole.  The join takes its hot
    ids from the same counts, which Spark computes once.
    """
    known = customers.select(F.col("cu_id").alias("inv_cu_id")).distinct()
    # The filter keeps the count in the plan, which makes it the one that the join's hot ids come from.
    ids = invoices.where(F.col("inv_cu_id").isNotNull()).groupBy("inv_cu_id").agg(F.count(F.lit(1)).alias("n")).where("n > 0").drop("n")
    unmatched = ids.join(known, "inv_cu_id", "left_anti")
    trimmed_known = customers.select(F.trim(F.col("cu_id")).alias("trimmed")).distinct().withColumn(
        "padding", F.lit(True)
    )
    reasons = unmatched.join(
        trimmed_known, F.trim(unmatched["inv_cu_id"]) == trimmed_known["trimmed"], "left"
    ).select(
        "inv_cu_id",
        F.when(F.col("padding"), F.lit("padding")).otherwise(F.lit("unknown")).alias("reason"),
    )
    with_id = salted_join(invoices, reasons.withColumnRenamed("inv_cu_id", "orphan_id"),
                          "inv_cu_id", "orphan_id", "inner")
    null_id = invoices.where(F.col("inv_cu_id").isNull()).withColumn("reason", F.lit("null_id"))
    cols = [f.name for f in schemas.INV_HEAD.fields] + ["reason"]
    return with_id.select(*cols).unionByName(null_id.select(*cols))


def ignored_credits(invoices: DataFrame) -> DataFrame:
    """Per stored invoice id: overpaid invoices and the credit balances never offset."""
    over = invoices.where((F.col("inv_paid") > F.col("inv_total")) & F.col("inv_cu_id").isNotNull())
    return over.groupBy("inv_cu_id").agg(
        F.count(F.lit(1)).alias("invoices"),
        F.sum(F.col("inv_paid") - F.col("inv_total")).cast(schemas.BALANCE).alias("credit"),
    )


def invoice_status_counts(invoices: DataFrame) -> DataFrame:
    """Invoices split into open, settled, overpaid and null_amount, with sums."""
    total, paid = F.col("inv_total"), F.col("inv_paid")
    status = (
        F.when(total.isNull() | paid.isNull(), F.lit("null_amount"))
        .when(total > paid, F.lit("open"))
        .when(total == paid, F.lit("settled"))
        .otherwise(F.lit("overpaid"))
    )
    return invoices.groupBy(status.alias("status")).agg(
        F.count(F.lit(1)).alias("invoices"),
        F.sum(total).cast(schemas.MONEY_SUM).alias("billed"),
        F.sum(paid).cast(schemas.MONEY_SUM).alias("paid"),
    )


def balance_by_group(customers: DataFrame, invoices: DataFrame) -> DataFrame:
    """Per stored group code: open invoice pairs, debtors and total open balance."""
    open_sums = (
        filter_open_invoices(invoices)
        .where(F.col("inv_cu_id").isNotNull())
        .groupBy("inv_cu_id")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.sum(F.col("inv_total") - F.col("inv_paid")).alias("owed"),
        )
    )
    pairs = customers.select("cu_id", "p_grp_code").join(
        open_sums, F.col("cu_id") == F.col("inv_cu_id"), "inner"
    )
    return pairs.groupBy("p_grp_code").agg(
        F.sum("n").alias("open_pairs"),
        F.countDistinct("cu_id").alias("debtors"),
        F.sum("owed").cast(schemas.BALANCE).alias("balance"),
    )


def balance_quantiles_approx(
    balances: DataFrame, quantiles=(0.25, 0.5, 0.75, 0.9, 0.99), accuracy: int = 10000
) -> DataFrame:
    """Approximate quantiles of ``balance_due`` (Greenwald-Khanna sketch).

    Rank error is at most ``1/accuracy`` of the row count; every result is one
    of the actual balances.
    """
    qs = [float(q) for q in quantiles]
    sketch = balances.agg(
        F.percentile_approx(F.col("balance_due").cast("double"), qs, accuracy).alias("values")
    )
    return sketch.select(
        F.posexplode(F.arrays_zip(F.array(*[F.lit(q) for q in qs]).alias("q"), F.col("values")))
    ).select(F.col("col.q").alias("q"), F.col("col.values").alias("balance")).where(
        F.col("balance").isNotNull()
    )



ADDRESS_PROBLEMS = ["missing", "empty", "blank", "line_break", "several", "no_at", "padded", "upper_case"]


def address_problem(email: Column) -> Column:
    """The first problem of an address, or ``ok``.

    missing (null), empty, blank (spaces or tabs only), line_break (CR or LF),
    several (``;``, ``,`` or two ``@``), no_at, padded (leading or trailing
    space or tab), upper_case.
    """
    return (
        F.when(email.isNull(), F.lit("missing"))
        .when(email == "", F.lit("empty"))
        .when(email.rlike("^[ \t]+\\z"), F.lit("blank"))
        .when(email.contains("\r") | email.contains("\n"), F.lit("line_break"))
        .when(email.contains(";") | email.contains(",") | email.rlike("@.*@"), F.lit("several"))
        .when(~email.contains("@"), F.lit("no_at"))
        .when(email.rlike("^[ \t]|[ \t]\\z"), F.lit("padded"))
        .when(email != F.lower(email), F.lit("upper_case"))
        .otherwise(F.lit("ok"))
    )


def address_problems(balances: DataFrame) -> DataFrame:
    """Debtor rows whose address has a problem, and whether a run would still try it.

    ``would_send`` is true when the run's address checks let the row through
    (an address that is not null, not empty and has no line break), so the
    message goes out to an address that is probably wrong.
    """
    email = F.col("email")
    flagged = balances.withColumn("problem", address_problem(email))
    would_send = email.isNotNull() & (email != "") & ~(email.contains("\r") | email.contains("\n"))
    return flagged.where(F.col("problem") != "ok").withColumn("would_send", would_send)


# Reference SQL (DuckDB dialect) for the audit reports.
DUPLICATE_CUSTOMER_IDS_SQL = """
WITH r AS (SELECT cu_id, num, bill_name, greeting, email, p_grp_code, COUNT(*) AS copies
           FROM bill_customer GROUP BY ALL)
SELECT cu_id, SUM(copies)::BIGINT AS row_count, COUNT(*) AS distinct_rows,
       COUNT(*) = 1 AS identical
FROM r GROUP BY cu_id HAVING SUM(copies) > 1
"""

ORPHAN_INVOICES_SQL = """
SELECT i.*,
       CASE WHEN i.inv_cu_id IS NULL THEN 'null_id'
            WHEN EXISTS (SELECT 1 FROM bill_customer c WHERE trim(c.cu_id, ' ') = trim(i.inv_cu_id, ' '))
              THEN 'padding'
            ELSE 'unknown' END AS reason
FROM inv_head i
WHERE NOT EXISTS (SELECT 1 FROM bill_customer c WHERE c.cu_id = i.inv_cu_id)
"""

IGNORED_CREDITS_SQL = """
SELECT inv_cu_id, COUNT(*) AS invoices, CAST(SUM(inv_paid - inv_total) AS DECIMAL(30,4)) AS credit
FROM inv_head WHERE inv_paid > inv_total AND inv_cu_id IS NOT NULL GROUP BY inv_cu_id
"""

INVOICE_STATUS_COUNTS_SQL = """
SELECT CASE WHEN inv_total IS NULL OR inv_paid IS NULL THEN 'null_amount'
            WHEN inv_total > inv_paid THEN 'open'
            WHEN inv_total = inv_paid THEN 'settled' ELSE 'overpaid' END AS status,
       COUNT(*) AS invoices,
       CAST(SUM(inv_total) AS DECIMAL(29,4)) AS billed,
       CAST(SUM(inv_paid) AS DECIMAL(29,4)) AS paid
FROM inv_head GROUP BY 1
"""

BALANCE_BY_GROUP_SQL = """
SELECT c.p_grp_code, COUNT(*) AS open_pairs, COUNT(DISTINCT c.cu_id) AS debtors,
       CAST(SUM(i.inv_total - i.inv_paid) AS DECIMAL(30,4)) AS balance
FROM inv_head i JOIN bill_customer c ON i.inv_cu_id = c.cu_id
WHERE i.inv_total > i.inv_paid
GROUP BY c.p_grp_code
"""


ADDRESS_PROBLEMS_SQL = """
WITH debtors AS (
  SELECT ltrim(c.cu_id, ' ') AS cu_id, c.num, c.bill_name, c.greeting, c.email,
         CAST(SUM(i.inv_total) - SUM(i.inv_paid) AS DECIMAL(30,4)) AS balance_due
  FROM inv_head i JOIN bill_customer c ON i.inv_cu_id = c.cu_id
  WHERE i.inv_total > i.inv_paid AND c.p_grp_code = 'ECRE'
  GROUP BY c.cu_id, c.num, c.bill_name, c.greeting, c.email
  HAVING SUM(i.inv_total) - SUM(i.inv_paid) > 0),
flagged AS (
  SELECT *, CASE
      WHEN email IS NULL THEN 'missing'
      WHEN email = '' THEN 'empty'
      WHEN regexp_full_match(email, '[ \t]+') THEN 'blank'
      WHEN contains(email, chr(13)) OR contains(email, chr(10)) THEN 'line_break'
      WHEN contains(email, ';') OR contains(email, ',') OR regexp_matches(email, '@.*@') THEN 'several'
      WHEN NOT contains(email, '@') THEN 'no_at'
      WHEN regexp_matches(email, '^[ \t]|[ \t]$') THEN 'padded'
      WHEN email <> lower(email) THEN 'upper_case'
      ELSE 'ok' END AS problem
  FROM debtors)
SELECT *, (email IS NOT NULL AND email <> '' AND NOT contains(email, chr(13))
           AND NOT contains(email, chr(10))) AS would_send
FROM flagged WHERE problem <> 'ok'
"""
