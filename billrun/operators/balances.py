"""Who owes how much.

The balance of a customer row is the sum of billed minus paid amounts over the
open invoices that carry its stored id.  Invoices are summed per stored id
*before* they meet the customer table: the partial aggregate is combined on
the map side, so a customer holding a third of all invoices sends one row per
task through the shuffle instead of a third of the table, and the join that
follows is one row per id on each side.

Semantics kept on purpose:

* Invoices are filtered before they are summed, so credits and overpaid
  invoices never offset debts; a null amount drops the invoice.
* Ids are joined and grouped as stored (padding and case count) and trimmed
  only for output.  Nothing deduplicates customers: an identical repeated row
  doubles its balance, and copies differing in a key field give separate rows.
"""

from __future__ import annotations

import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from billrun import schemas
from billrun.functions.ids import trim_customer_id
from billrun.operators.skew import salted_join

KEYS = schemas.CUSTOMER_KEYS
DEFAULT_GROUP = "ECRE"


def filter_open_invoices(invoices: DataFrame) -> DataFrame:
    """Invoices not fully paid: ``inv_total > inv_paid``; a null in either drops it."""
    return invoices.where(F.col("inv_total") > F.col("inv_paid"))


def filter_customer_group(
    customers: DataFrame, group: str = DEFAULT_GROUP, collation: str | None = None
) -> DataFrame:
    """Customers of one billing group, compared exactly unless a collation is given.

    ``collation='UTF8_LCASE_RTRIM'`` makes ``'ecre '`` equal ``'ECRE'``, as a
    case- and trailing-space-insensitive database would compare them.
    """
    code = F.col("p_grp_code")
    if collation:
        code = F.collate(code, collation)
    return customers.where(code == F.lit(group))


def project_customer_fields(customers: DataFrame) -> DataFrame:
    """The fields a statement needs, with the id's leading padding removed."""
    return customers.select(
        trim_customer_id(F.col("cu_id")).alias("cu_id"), "num", "bill_name", "greeting", "email"
    )


def join_invoice_customer(invoices: DataFrame, customers: DataFrame, salts: int = 64) -> DataFrame:
    """Every invoice paired with every customer row holding exactly its stored id.

    One row per pair, so the hot customer's invoices cannot be combined
    first; they are spread over ``salts`` tasks instead (``operators.skew``).
    """
    joined = salted_join(invoices, customers, "inv_cu_id", "cu_id", "inner", salts=salts)
    return joined.select(*invoices.columns, *customers.columns)


def invoice_sums_by_id(invoices: DataFrame) -> DataFrame:
    """``inv_cu_id, sum_total, sum_paid, invoices`` per stored customer id."""
    return (
        invoices.where(F.col("inv_cu_id").isNotNull())
        .groupBy("inv_cu_id")
        .agg(
            F.sum("inv_total").alias("sum_total"),
            F.sum("inv_paid").alias("sum_paid"),
            F.count(F.lit(1)).alias("invoices"),
        )
    )


def customer_totals(invoices: DataFrame, customers: DataFrame) -> DataFrame:
    """Billed and paid sums per customer key over all given invoice/customer pairs.

    Sums skip nulls and are null when every value is null.  ``cu_id`` stays as
    stored.
    """
    sums = invoice_sums_by_id(invoices)
    pairs = customers.select(*KEYS).join(sums, F.col("cu_id") == F.col("inv_cu_id"), "inner")
    return pairs.groupBy(*KEYS).agg(
        F.sum("sum_total").cast(schemas.MONEY_SUM).alias("sum_total"),
        F.sum("sum_paid").cast(schemas.MONEY_SUM).alias("sum_paid"),
    )


def agg_customer_totals(
    customers: DataFrame, invoices: DataFrame, group: str = DEFAULT_GROUP
) -> DataFrame:
    """Sums of open invoices per customer key of one group, id untrimmed."""
    return customer_totals(filter_open_invoices(invoices), filter_customer_group(customers, group))


def with_balance(totals: DataFrame) -> DataFrame:
    """Replace the two sums by ``balance_due = sum_total - sum_paid``."""
    return totals.select(
        *KEYS, (F.col("sum_total") - F.col("sum_paid")).cast(schemas.BALANCE).alias("balance_due")
    )


def agg_balance_due(customers: DataFrame, invoices: DataFrame, group: str = DEFAULT_GROUP) -> DataFrame:
    """Billed minus paid over *all* invoices of one group's customers, id untrimmed."""
    return with_balance(customer_totals(invoices, filter_customer_group(customers, group)))


def having_positive_balance(balances: DataFrame) -> DataFrame:
    """Rows that owe money: ``balance_due > 0``; null, zero and negative drop."""
    return balances.where(F.col("balance_due") > 0)


def debtor_balances(
    customers: DataFrame,
    invoices: DataFrame,
    group: str = DEFAULT_GROUP,
    collation: str | None = None,
) -> DataFrame:
    """Debtors of one group with the stored id kept as ``stored_id``.

    Columns: ``stored_id, cu_id`` (trimmed), ``num, bill_name, greeting, email,
    balance_due``.
    """
    totals = customer_totals(
        filter_open_invoices(invoices), filter_customer_group(customers, group, collation)
    )
    owed = having_positive_balance(with_balance(totals))
    return owed.select(
        F.col("cu_id").alias("stored_id"),
        trim_customer_id(F.col("cu_id")).alias("cu_id"),
        "num",
        "bill_name",
        "greeting",
        "email",
        "balance_due",
    )


def balance_due(
    customers: DataFrame,
    invoices: DataFrame,
    group: str = DEFAULT_GROUP,
    collation: str | None = None,
) -> DataFrame:
    """Who owes how much: one row per customer key with a positive open balance."""
    return debtor_balances(customers, invoices, group, collation).drop("stored_id")


def override_recipient(balances: DataFrame, address: str) -> DataFrame:
    """Test mode: every row's ``email`` replaced by one address, after grouping."""
    return balances.withColumn("email", F.lit(address))


def top_n(df: DataFrame, n: int, *order_cols) -> DataFrame:
    """The first ``n`` rows in the given order: a distributed top-k, not a full sort."""
    return df.orderBy(*order_cols).limit(n)


# Reference SQL (DuckDB dialect) for the balance queries; the tables are views
# under their own names.
BALANCE_DUE_SQL = """
SELECT ltrim(c.cu_id, ' ') AS cu_id, c.num, c.bill_name, c.greeting, c.email,
       CAST(SUM(i.inv_total) - SUM(i.inv_paid) AS DECIMAL(30,4)) AS balance_due
FROM inv_head i JOIN bill_customer c ON i.inv_cu_id = c.cu_id
WHERE i.inv_total > i.inv_paid AND c.p_grp_code = 'ECRE'
GROUP BY c.cu_id, c.num, c.bill_name, c.greeting, c.email
HAVING SUM(i.inv_total) - SUM(i.inv_paid) > 0
"""

AGG_CUSTOMER_TOTALS_SQL = """
SELECT c.cu_id, c.num, c.bill_name, c.greeting, c.email,
       CAST(SUM(i.inv_total) AS DECIMAL(29,4)) AS sum_total,
       CAST(SUM(i.inv_paid) AS DECIMAL(29,4)) AS sum_paid
FROM inv_head i JOIN bill_customer c ON i.inv_cu_id = c.cu_id
WHERE i.inv_total > i.inv_paid AND c.p_grp_code = 'ECRE'
GROUP BY c.cu_id, c.num, c.bill_name, c.greeting, c.email
"""

AGG_BALANCE_DUE_SQL = """
SELECT c.cu_id, c.num, c.bill_name, c.greeting, c.email,
       CAST(SUM(i.inv_total) - SUM(i.inv_paid) AS DECIMAL(30,4)) AS balance_due
FROM inv_head i JOIN bill_customer c ON i.inv_cu_id = c.cu_id
WHERE c.p_grp_code = 'ECRE'
GROUP BY c.cu_id, c.num, c.bill_name, c.greeting, c.email
"""

HAVING_POSITIVE_BALANCE_SQL = f"SELECT * FROM ({AGG_BALANCE_DUE_SQL}) WHERE balance_due > 0"

FILTER_OPEN_INVOICES_SQL = "SELECT * FROM inv_head WHERE inv_total > inv_paid"

FILTER_CUSTOMER_GROUP_SQL = "SELECT * FROM bill_customer WHERE p_grp_code = 'ECRE'"

PROJECT_CUSTOMER_FIELDS_SQL = (
    "SELECT ltrim(cu_id, ' ') AS cu_id, num, bill_name, greeting, email FROM bill_customer"
)

JOIN_INVOICE_CUSTOMER_SQL = (
    "SELECT i.*, c.* FROM inv_head i JOIN bill_customer c ON i.inv_cu_id = c.cu_id"
)

OVERRIDE_RECIPIENT_SQL = f"""
SELECT cu_id, num, bill_name, greeting, 'billing-test@example.com' AS email, balance_due
FROM ({BALANCE_DUE_SQL})
"""

TRIM_CUSTOMER_ID_SQL = "SELECT cu_id AS stored_id, ltrim(cu_id, ' ') AS cu_id FROM bill_customer"


AGE_BUCKETS = ["days_0_30", "days_31_60", "days_61_90", "days_over_90", "undated"]


def age_bucket(inv_date: Column, as_of: Column) -> Column:
    """Days from invoice date to ``as_of``: 0-30 (or future-dated), 31-60, 61-90, over 90."""
    age = F.datediff(as_of, inv_date)
    return (
        F.when(inv_date.isNull(), F.lit("undated"))
        .when(age <= 30, F.lit("days_0_30"))
        .when(age <= 60, F.lit("days_31_60"))
        .when(age <= 90, F.lit("days_61_90"))
        .otherwise(F.lit("days_over_90"))
    )


def balance_aging(
    customers: DataFrame, invoices: DataFrame, as_of: datetime.date, group: str = DEFAULT_GROUP
) -> DataFrame:
    """Each debtor's open balance split by invoice age as of a date.

    The rows are those of ``balance_due``; the five age columns add up to
    ``balance_due``.  Open amounts are summed per stored id and age bucket
    first (combined on the map side), then paired with customer rows.
    """
    as_of = F.lit(as_of).cast("date")
    owed = F.col("inv_total") - F.col("inv_paid")
    bucket = age_bucket(F.col("inv_date"), as_of)
    per_id = (
        filter_open_invoices(invoices)
        .where(F.col("inv_cu_id").isNotNull())
        .groupBy("inv_cu_id")
        .agg(*[F.sum(F.when(bucket == b, owed)).alias(b) for b in AGE_BUCKETS],
             F.sum(owed).alias("owed"))
    )
    pairs = filter_customer_group(customers, group).select(*KEYS).join(
        per_id, F.col("cu_id") == F.col("inv_cu_id"), "inner"
    )
    grouped = pairs.groupBy(*KEYS).agg(
        *[F.coalesce(F.sum(b), F.lit(0)).cast(schemas.BALANCE).alias(b) for b in AGE_BUCKETS],
        F.sum("owed").cast(schemas.BALANCE).alias("balance_due"),
    )
    return grouped.where(F.col("balance_due") > 0).select(
        trim_customer_id(F.col("cu_id")).alias("cu_id"),
        "num", "bill_name", "greeting", "email", *AGE_BUCKETS, "balance_due",
    )


BALANCE_AGING_SQL = """
WITH as_of_day AS (SELECT CAST(run_ts AS DATE) AS d FROM billing_run WHERE run_id = 'run-202702-raw'),
pairs AS (
  SELECT c.cu_id, c.num, c.bill_name, c.greeting, c.email,
         i.inv_total - i.inv_paid AS owed, i.inv_date,
         date_diff('day', i.inv_date, (SELECT d FROM as_of_day)) AS age
  FROM inv_head i JOIN bill_customer c ON i.inv_cu_id = c.cu_id
  WHERE i.inv_total > i.inv_paid AND c.p_grp_code = 'ECRE')
SELECT ltrim(cu_id, ' ') AS cu_id, num, bill_name, greeting, email,
  CAST(coalesce(SUM(owed) FILTER (WHERE inv_date IS NOT NULL AND age <= 30), 0) AS DECIMAL(30,4)) AS days_0_30,
  CAST(coalesce(SUM(owed) FILTER (WHERE age > 30 AND age <= 60), 0) AS DECIMAL(30,4)) AS days_31_60,
  CAST(coalesce(SUM(owed) FILTER (WHERE age > 60 AND age <= 90), 0) AS DECIMAL(30,4)) AS days_61_90,
  CAST(coalesce(SUM(owed) FILTER (WHERE age > 90), 0) AS DECIMAL(30,4)) AS days_over_90,
  CAST(coalesce(SUM(owed) FILTER (WHERE inv_date IS NULL), 0) AS DECIMAL(30,4)) AS undated,
  CAST(SUM(owed) AS DECIMAL(30,4)) AS balance_due
FROM pairs GROUP BY cu_id, num, bill_name, greeting, email HAVING SUM(owed) > 0
"""
