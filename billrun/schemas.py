"""Declared schemas of the source tables and of the tables the library writes.

Sources are read with these schemas so types are fixed once, at the scan.
"""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(19, 4)
MONEY_SUM = T.DecimalType(29, 4)
BALANCE = T.DecimalType(30, 4)

BILL_CUSTOMER = T.StructType([
    T.StructField("cu_id", T.StringType()),
    T.StructField("num", T.LongType()),
    T.StructField("bill_name", T.StringType()),
    T.StructField("greeting", T.StringType()),
    T.StructField("email", T.StringType()),
    T.StructField("p_grp_code", T.StringType()),
])

INV_HEAD = T.StructType([
    T.StructField("inv_id", T.LongType()),
    T.StructField("inv_no", T.StringType()),
    T.StructField("inv_date", T.DateType()),
    T.StructField("inv_cu_id", T.StringType()),
    T.StructField("inv_total", MONEY),
    T.StructField("inv_paid", MONEY),
])

STATEMENT_FILE = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("modification_time", T.TimestampNTZType()),
    T.StructField("length", T.LongType()),
    T.StructField("content", T.BinaryType()),
])

BILLING_RUN = T.StructType([
    T.StructField("run_id", T.StringType()),
    T.StructField("run_ts", T.TimestampNTZType()),
    T.StructField("channel", T.StringType()),
    T.StructField("p_grp_code", T.StringType()),
    T.StructField("company", T.StringType()),
    T.StructField("sender", T.StringType()),
    T.StructField("reply_to", T.StringType()),
    T.StructField("recipient_override", T.StringType()),
    T.StructField("max_customers", T.IntegerType()),
    T.StructField("date_label", T.StringType()),
])

DELIVERY_LOG = T.StructType([
    T.StructField("ts", T.TimestampNTZType()),
    T.StructField("level", T.StringType()),
    T.StructField("run_id", T.StringType()),
    T.StructField("message_id", T.StringType()),
    T.StructField("cu_id", T.StringType()),
    T.StructField("recipient", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("status_code", T.IntegerType()),
    T.StructField("detail", T.StringType()),
    T.StructField("log_day", T.StringType()),
])

MAIL_LOG_TEXT = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("line", T.StringType()),
])

SOURCES = {
    "bill_customer": BILL_CUSTOMER,
    "inv_head": INV_HEAD,
    "statement_file": STATEMENT_FILE,
    "billing_run": BILLING_RUN,
    "delivery_log": DELIVERY_LOG,
    "mail_log_text": MAIL_LOG_TEXT,
    "monthly_statement": STATEMENT_FILE,
}

ATTACHMENT = T.StructType([
    T.StructField("content", T.StringType()),
    T.StructField("filename", T.StringType()),
    T.StructField("type", T.StringType()),
    T.StructField("disposition", T.StringType()),
])

ENVELOPE = T.StructType([
    T.StructField("sender", T.StringType()),
    T.StructField("recipient", T.StringType()),
    T.StructField("reply_to", T.StringType()),
    T.StructField("subject", T.StringType()),
])

OUTBOX = T.StructType([
    T.StructField("message_id", T.StringType()),
    T.StructField("cu_id", T.StringType()),
    T.StructField("recipient", T.StringType()),
    T.StructField("payload", T.StringType()),
    T.StructField("run_id", T.StringType()),
    T.StructField("channel", T.StringType()),
])

STORED_OUTBOX = T.StructType(OUTBOX.fields + [T.StructField("attempt", T.StringType())])

OUTCOME = T.StructType([
    T.StructField("message_id", T.StringType()),
    T.StructField("run_id", T.StringType()),
    T.StructField("channel", T.StringType()),
    T.StructField("cu_id", T.StringType()),
    T.StructField("recipient", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("status_code", T.IntegerType()),
    T.StructField("detail", T.StringType()),
    T.StructField("ts", T.TimestampNTZType()),
    T.StructField("attempt", T.IntegerType()),
])

CUSTOMER_KEYS = ["cu_id", "num", "bill_name", "greeting", "email"]
