"""Explain and check what customers were or will be asked to pay."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from billrun.functions.ids import statement_file_name, trim_customer_id
from billrun.operators import balances as B
from billrun.sources.statements import file_name_of

MONTHS = "file:/data/billing/months/"


def _customer_copies(customers: DataFrame, group: str) -> DataFrame:
    """Each different customer row of a group and how often it is stored."""
    return B.filter_customer_group(customers, group).groupBy(*B.KEYS).agg(F.count("*").alias("copies"))


def balance_lines(customers: DataFrame, invoices: DataFrame, group: str = B.DEFAULT_GROUP) -> DataFrame:
    """The open invoices behind every balance, oldest first, with a running balance.

    ``times_counted`` says how often the balance counts an invoice, which is more than
    once if the invoice or the customer is stored repeatedly.  Undated invoices come last.
    """
    amounts = ["inv_id", "inv_no", "inv_date", "inv_total", "inv_paid"]
    owed, money = F.col("inv_total") - F.col("inv_paid"), "decimal(38,4)"
    day = F.coalesce(F.unix_date("inv_date"), F.lit(2**31 - 1))
    open_ = B.filter_open_invoices(invoices).where(F.col("inv_cu_id").isNotNull()).withColumn("day", day)
    # Sums by day first: a customer with very many invoices is then neither one window nor
    # one task, and the customer's fields come in with the days, not with every invoice.
    days = open_.groupBy("inv_cu_id", "day").agg(F.sum(owed).cast(money).alias("owed"))
    earlier = Window.partitionBy("inv_cu_id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = days.withColumn("before", F.coalesce(F.sum("owed").over(earlier), F.lit(0)).cast(money))
    owners = _customer_copies(customers, group)
    days = days.join(owners, days.inv_cu_id == owners.cu_id).select("inv_cu_id", "day", "before", *B.KEYS, "copies")
    lines = open_.repartition("inv_cu_id", "day").groupBy("inv_cu_id", "day", *amounts).agg(F.count("*").alias("n"))
    within = Window.partitionBy("inv_cu_id", "day").orderBy("inv_id").rowsBetween(Window.unboundedPreceding, 0)
    lines = lines.withColumn("sum", F.sum((F.col("n") * owed).cast(money)).over(within))
    return lines.join(days, ["inv_cu_id", "day"]).select(
        trim_customer_id(F.col("cu_id")).alias("cu_id"), *B.KEYS[1:], *amounts, (F.col("n") * F.col("copies")).alias("times_counted"),
        (F.col("copies") * (F.col("sum") + F.col("before")).cast(money)).cast(money).alias("running_balance"),
    )


BALANCE_LINES_SQL = """
WITH i AS (SELECT inv_cu_id, inv_id, inv_no, inv_date, inv_total, inv_paid, count(*) n FROM inv_head WHERE inv_total > inv_paid GROUP BY ALL),
c AS (SELECT cu_id, num, bill_name, greeting, email, count(*) m FROM bill_customer WHERE p_grp_code = 'ECRE' GROUP BY ALL)
SELECT ltrim(cu_id, ' ') AS cu_id, num, bill_name, greeting, email, inv_id, inv_no, inv_date, inv_total, inv_paid, n * m AS times_counted,
       CAST(sum(n * m * (inv_total - inv_paid)) OVER (PARTITION BY cu_id, num, bill_name, greeting, email ORDER BY inv_date NULLS LAST, inv_id) AS DECIMAL(38,4)) AS running_balance
FROM i JOIN c ON inv_cu_id = cu_id
"""


def overstated_balances(customers: DataFrame, invoices: DataFrame, group: str = B.DEFAULT_GROUP) -> DataFrame:
    """Customers asked for more than they owe, because customer or invoice rows are repeated."""
    asked = B.debtor_balances(customers, invoices, group).groupBy(F.col("stored_id").alias("cu_id")).agg(
        F.count("*").alias("messages"), F.sum("balance_due").cast("decimal(38,4)").alias("claimed")
    )
    once = B.filter_open_invoices(invoices).select("inv_cu_id", "inv_id", "inv_total", "inv_paid").dropDuplicates(["inv_id"])
    owed = once.groupBy("inv_cu_id").agg(F.sum(F.col("inv_total") - F.col("inv_paid")).cast("decimal(38,4)").alias("owed"))
    excess = (F.col("claimed") - F.col("owed")).cast("decimal(38,4)")
    return asked.join(owed, asked.cu_id == owed.inv_cu_id).select("cu_id", "messages", "claimed", "owed", excess.alias("excess")).where("excess > 0")


OVERSTATED_BALANCES_SQL = """
WITH c AS (SELECT cu_id, num, bill_name, greeting, email, count(*) m FROM bill_customer WHERE p_grp_code = 'ECRE' GROUP BY ALL),
i AS (SELECT inv_cu_id, sum(inv_total - inv_paid) s FROM inv_head WHERE inv_total > inv_paid GROUP BY ALL),
o AS (SELECT inv_cu_id, sum(a) owed FROM (SELECT DISTINCT inv_id, inv_cu_id, inv_total - inv_paid a FROM inv_head WHERE inv_total > inv_paid) GROUP BY ALL)
SELECT cu_id, count(*) AS messages, CAST(sum(m * s) AS DECIMAL(38,4)) AS claimed, CAST(any_value(owed) AS DECIMAL(38,4)) AS owed,
       CAST(sum(m * s) - any_value(owed) AS DECIMAL(38,4)) AS excess
FROM c JOIN i ON i.inv_cu_id = cu_id JOIN o ON o.inv_cu_id = cu_id GROUP BY cu_id HAVING sum(m * s) > any_value(owed)
"""


def month_folder(month: str) -> str:
    """The folder that keeps a month's statements."""
    return f"{MONTHS}{month}/"


def month_file(month: str, customer: Column) -> Column:
    """Where a month's statement of a trimmed customer id lies."""
    return F.concat(F.lit(f"{MONTHS}{month}/os_"), customer, F.lit(".pdf"))


def month_statements(statements: DataFrame, month: str) -> DataFrame:
    """The files that lie in a month's folder itself, not in folders below it."""
    return statements.where(F.col("path") == F.concat(F.lit(month_folder(month)), F.substring_index("path", "/", -1)))


def sent_copies(log: DataFrame, statements: DataFrame, run_id: str, month: str) -> DataFrame:
    """Every message a run sent, with the statement it carried.

    ``changed_since`` marks files written again after sending.  A message whose file is
    gone keeps its row.
    """
    sent = log.where((F.col("run_id") == run_id) & (F.col("status") == "sent")).dropDuplicates()
    files = statements.where((F.col("length") > 0) & F.col("path").startswith(f"{MONTHS}{month}/"))
    return sent.join(files, F.col("path") == month_file(month, F.col("cu_id")), "left").select(
        "message_id", "cu_id", "recipient", "ts", "path", "content", (F.col("modification_time") > F.col("ts")).alias("changed_since")
    )


SENT_COPIES_SQL = """
SELECT message_id, cu_id, recipient, ts, path, content, modification_time > ts AS changed_since
FROM (SELECT DISTINCT * FROM delivery_log WHERE run_id = 'run-202701-raw' AND status = 'sent')
LEFT JOIN (SELECT * FROM monthly_statement WHERE length > 0) ON path = 'file:/data/billing/months/202701/os_' || cu_id || '.pdf'
"""


def suspect_statements(debtors: DataFrame, statements: DataFrame, runs: DataFrame, month: str, earlier: str, last_run: str) -> DataFrame:
    """Debtors' statement files of a month that should be held back before a run.

    A file may date from before the last run, repeat last month's content, or be the same
    as another customer's.  Contents are compared by digest, so they stay at the scan.
    """
    name = rf"^{MONTHS}({earlier}|{month})/os_(.*)\.pdf\z"
    files = statements.where((F.col("length") > 0) & F.col("path").rlike(f"(?s){name}")).select(
        "path", "modification_time", F.regexp_extract("path", f"(?s){name}", 1).alias("month"),
        F.regexp_extract("path", f"(?s){name}", 2).alias("cu_id"), F.sha2("content", 256).alias("digest"),
    )
    owners = files.groupBy("digest").agg((F.min("cu_id") != F.max("cu_id")).alias("shared"))
    before = files.where(F.col("month") == earlier).select("cu_id", F.col("digest").alias("old"))
    began = runs.where(F.col("run_id") == last_run).agg(F.max("run_ts").alias("began"))  # one row
    checked = files.where(F.col("month") == month).join(debtors.select("cu_id").distinct(), "cu_id", "left_semi")
    found = checked.join(before, "cu_id", "left").join(owners, "digest").join(F.broadcast(began))
    return found.select(
        "path", "cu_id", F.coalesce(F.col("modification_time") <= F.col("began"), F.lit(False)).alias("not_rewritten"),
        F.coalesce(F.col("digest") == F.col("old"), F.lit(False)).alias("same_as_last_month"), "shared",
    ).where("not_rewritten or same_as_last_month or shared")


SUSPECT_STATEMENTS_SQL = r"""
WITH f AS (SELECT *, regexp_extract(path, 'months/(\d+)/os_(.*)\.pdf$', 1) AS month, regexp_extract(path, 'months/(\d+)/os_(.*)\.pdf$', 2) AS id
           FROM monthly_statement WHERE length > 0 AND regexp_matches(path, '^file:/data/billing/months/(202701|202702)/os_.*\.pdf$')),
d AS (SELECT DISTINCT ltrim(cu_id, ' ') AS id FROM bill_customer JOIN inv_head ON inv_cu_id = cu_id WHERE p_grp_code = 'ECRE' AND inv_total > inv_paid),
r AS (SELECT a.path, a.id AS cu_id, a.modification_time <= (SELECT run_ts FROM billing_run WHERE run_id = 'run-202701-raw') AS not_rewritten,
        EXISTS (SELECT 1 FROM f b WHERE b.month = '202701' AND b.id = a.id AND b.content = a.content) AS same_as_last_month,
        EXISTS (SELECT 1 FROM f b WHERE b.id <> a.id AND b.content = a.content) AS shared
      FROM f a WHERE a.month = '202702' AND a.id IN (SELECT id FROM d))
SELECT * FROM r WHERE not_rewritten OR same_as_last_month OR shared
"""


def send_pace(log: DataFrame) -> DataFrame:
    """How fast each attempt of a run sent, its busiest minute and its longest pause.

    Everything is first worked out within single minutes, so an attempt with very many
    messages is never one group.
    """
    keys = ["run_id", "log_day"]
    minute = F.concat(F.substring(F.col("ts").cast("string"), 1, 16), F.lit(":00")).cast("timestamp_ntz")
    sent = log.where(F.col("status").isin("sent", "failed")).dropDuplicates().withColumn("minute", minute)
    gap = F.struct((F.col("next") - F.col("ts")).alias("gap"), (F.expr("TIMESTAMP_NTZ'9999-12-31 00:00:00'") - F.col("ts")).alias("left"), F.col("ts"))
    within = sent.withColumn("next", F.lead("ts").over(Window.partitionBy(*keys, "minute").orderBy("ts")))
    minutes = within.groupBy(*keys, "minute").agg(
        F.count("*").alias("n"), F.count(F.when(F.col("status_code") == 429, 1)).alias("limited"),
        F.min("ts").alias("first"), F.max("ts").alias("last"), F.max(F.when(F.col("next").isNotNull(), gap)).alias("inner"),
    )
    across = minutes.withColumn("next", F.lead("first").over(Window.partitionBy(*keys).orderBy("minute"))).withColumn("ts", F.col("last"))
    busiest = F.max(F.struct("n", (F.expr("TIMESTAMP_NTZ'9999-12-31 00:00:00'") - F.col("minute")).alias("left"), "minute"))
    found = across.groupBy(*keys).agg(
        F.sum("n").alias("messages"), F.sum("limited").alias("rate_limited"), F.min("first").alias("first_ts"), F.max("last").alias("last_ts"),
        busiest.alias("busy"), F.greatest(F.max("inner"), F.max(F.when(F.col("next").isNotNull(), gap))).alias("pause"),
    )
    length = sum(F.extract(F.lit(unit), F.col("pause.gap")) * size for unit, size in (("DAY", 86400), ("HOUR", 3600), ("MINUTE", 60), ("SECOND", 1)))
    return found.select(
        *keys, "messages", "rate_limited", "first_ts", "last_ts", F.col("busy.minute").alias("busiest_minute"), F.col("busy.n").alias("busiest_messages"),
        F.col("pause.ts").alias("pause_start"), length.cast("decimal(18,6)").alias("pause_seconds"),
    )


SEND_PACE_SQL = """
WITH m AS (SELECT DISTINCT * FROM delivery_log WHERE status IN ('sent', 'failed')),
p AS (SELECT run_id, log_day, ts, lead(ts) OVER (PARTITION BY run_id, log_day ORDER BY ts) - ts AS gap FROM m),
q AS (SELECT run_id, log_day, ts AS pause_start, epoch_us(TIMESTAMP '2000-01-01' + gap) - epoch_us(TIMESTAMP '2000-01-01') AS us,
             row_number() OVER (PARTITION BY run_id, log_day ORDER BY gap DESC, ts) AS r FROM p WHERE gap IS NOT NULL),
b AS (SELECT run_id, log_day, date_trunc('minute', ts) AS busiest_minute, count(*) AS n FROM m GROUP BY ALL),
c AS (SELECT *, row_number() OVER (PARTITION BY run_id, log_day ORDER BY n DESC, busiest_minute) AS r FROM b)
SELECT m.run_id, m.log_day, count(*) AS messages, count(*) FILTER (status_code = 429) AS rate_limited, min(ts) AS first_ts, max(ts) AS last_ts,
       any_value(c.busiest_minute) AS busiest_minute, any_value(c.n) AS busiest_messages, any_value(q.pause_start) AS pause_start,
       CAST(any_value(q.us) / 1000000 AS DECIMAL(18,6)) AS pause_seconds
FROM m JOIN c ON c.run_id = m.run_id AND c.log_day = m.log_day AND c.r = 1
LEFT JOIN q ON q.run_id = m.run_id AND q.log_day = m.log_day AND q.r = 1 GROUP BY m.run_id, m.log_day
"""


def outdated_statements(customers: DataFrame, invoices: DataFrame, statements: DataFrame, group: str = B.DEFAULT_GROUP) -> DataFrame:
    """Debtors' statement files that are older than open invoices in the balance a run would state.

    Invoices are summed by customer and day before they meet the files, so a customer with
    very many is some hundred rows by then.
    """
    once = B.filter_open_invoices(invoices).groupBy("inv_id", "inv_cu_id", "inv_date").agg(F.max(F.col("inv_total") - F.col("inv_paid")).alias("amount"))
    days = once.groupBy("inv_cu_id", "inv_date").agg(F.count("*").alias("n"), F.sum("amount").cast("decimal(38,4)").alias("amount"))
    owners = B.filter_customer_group(customers, group).select("cu_id", statement_file_name(trim_customer_id(F.col("cu_id"))).alias("file_name")).distinct()
    files = statements.where(F.col("length") > 0).select("path", "modification_time", file_name_of(F.col("path")).alias("file_name"))
    newer = (F.col("inv_cu_id") == F.col("cu_id")) & (F.col("inv_date") > F.col("modification_time").cast("date"))
    return owners.join(files, "file_name").join(days, newer).groupBy("cu_id", "path", "modification_time").agg(
        F.sum("n").alias("newer_invoices"), F.sum("amount").cast("decimal(38,4)").alias("newer_amount"), F.max("inv_date").alias("newest_date")
    )


OUTDATED_STATEMENTS_SQL = """
WITH c AS (SELECT DISTINCT cu_id FROM bill_customer WHERE p_grp_code = 'ECRE'),
i AS (SELECT DISTINCT inv_id, inv_cu_id, inv_date, inv_total - inv_paid AS amount FROM inv_head WHERE inv_total > inv_paid),
f AS (SELECT * FROM statement_file WHERE length > 0)
SELECT cu_id, path, modification_time, count(*) AS newer_invoices, CAST(sum(amount) AS DECIMAL(38,4)) AS newer_amount, max(inv_date) AS newest_date
FROM c JOIN f ON string_split(path, '/')[-1] = 'os_' || ltrim(cu_id, ' ') || '.pdf'
JOIN i ON inv_cu_id = cu_id AND inv_date > CAST(modification_time AS DATE) GROUP BY ALL
"""


def _alike(text: Column) -> Column:
    """Text without spaces at both ends and with a-z as A-Z."""
    return F.translate(F.trim(text), string.ascii_lowercase, string.ascii_uppercase)


def unbilled_debts(customers: DataFrame, invoices: DataFrame, group: str = B.DEFAULT_GROUP) -> DataFrame:
    """Open invoices that no run asks for, because an id or the group code is stored in another way.

    ``group_amount`` is what only the group code keeps out; ``id_amount`` is what the
    customer id does.
    """
    once = B.filter_open_invoices(invoices).groupBy("inv_id", "inv_cu_id").agg(F.max(F.col("inv_total") - F.col("inv_paid")).alias("amount"))
    stored = once.groupBy("inv_cu_id").agg(F.count("*").alias("n"), F.sum("amount").alias("amount")).withColumn("alike", _alike(F.col("inv_cu_id")))
    members = customers.where(_alike(F.col("p_grp_code")) == _alike(F.lit(group)))
    exact = members.groupBy(F.col("cu_id").alias("inv_cu_id")).agg(F.max(F.col("p_grp_code") == group).alias("billed"))
    known = members.select(_alike(F.col("cu_id")).alias("alike")).distinct()
    missed = stored.join(exact, "inv_cu_id", "left").where(~F.coalesce("billed", F.lit(False))).join(known, "alike", "left_semi")

    def total(amount: Column, name: str) -> Column:
        return F.coalesce(F.sum(amount), F.lit(0)).cast("decimal(38,4)").alias(name)

    return missed.groupBy(F.col("alike").alias("cu_id")).agg(
        F.sum("n").alias("invoices"), total(F.col("amount"), "amount"),
        total(F.when(F.col("billed").isNotNull(), F.col("amount")), "group_amount"), total(F.when(F.col("billed").isNull(), F.col("amount")), "id_amount"),
    )


UNBILLED_DEBTS_SQL = """
WITH c AS (SELECT cu_id, p_grp_code = 'ECRE' AS exact, regexp_replace(cu_id, '^ +| +$', '', 'g') AS bare FROM bill_customer
           WHERE regexp_full_match(p_grp_code, ' *[Ee][Cc][Rr][Ee] *')),
i AS (SELECT DISTINCT inv_id, inv_cu_id, inv_total - inv_paid AS a, regexp_replace(inv_cu_id, '^ +| +$', '', 'g') AS bare FROM inv_head WHERE inv_total > inv_paid),
m AS (SELECT a, translate(bare, 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') AS cu_id, inv_cu_id IN (SELECT cu_id FROM c) AS by_group FROM i
      WHERE inv_cu_id NOT IN (SELECT cu_id FROM c WHERE exact))
SELECT cu_id, count(*) AS invoices, CAST(sum(a) AS DECIMAL(38,4)) AS amount, CAST(coalesce(sum(a) FILTER (by_group), 0) AS DECIMAL(38,4)) AS group_amount,
       CAST(coalesce(sum(a) FILTER (NOT by_group), 0) AS DECIMAL(38,4)) AS id_amount
FROM m WHERE cu_id IN (SELECT translate(bare, 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') FROM c) GROUP BY cu_id
"""
