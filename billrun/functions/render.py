"""Subjects and bodies of the three channels.

Templates use ``{name}`` placeholders.  Each is split once, on the Spark driver, into
literal text and named values, and becomes a single ``concat`` expression, so
rendering a billion rows is plain JVM string work.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from billrun.functions.money import format_money_raw, round_2dp

# Subject and body wordings of the three channels; the values must match the
# statements customers already receive.  {G} is the greeting, {B} the balance
# at four decimals, {M} the balance at two decimals, {company} and
# {date_label} come from the run settings.
SUBJECT_RAW = "Your Invoice from {company}"
SUBJECT_MIME = "Invoice from {company}"
SUBJECT_JSON = "{company} Statement {date_label} – Balance Due ${M}"
BODY_RAW = (
    "Dear {G},\n\nPlease find attached your invoice. "
    "Your current balance due is {B}.\n\nThank you."
)
BODY_MIME = (
    "{G},\n\nPlease find attached your invoice. "
    "Your current balance due is ${M}.\n\nThank you,\n{company} Team"
)
BODY_HTML = (
    "<p>Dear {G}</p><p>Your {company} statement balance is <strong>${M}</strong>. "
    "Please see your invoice attached.</p>"
)

DEFAULT_GREETING = "Customer"

_PLACEHOLDER = re.compile(r"\{(\w+)\}")


def render(template: str, values: dict[str, Column]) -> Column:
    """One ``concat`` of the template's literal parts and the named columns.

    Every value must be non-null (coalesce first): ``concat`` is null if any
    argument is.
    """
    parts: list[Column] = []
    pos = 0
    for match in _PLACEHOLDER.finditer(template):
        if match.start() > pos:
            parts.append(F.lit(template[pos : match.start()]))
        parts.append(values[match.group(1)])
        pos = match.end()
    if pos < len(template):
        parts.append(F.lit(template[pos:]))
    return F.concat(*parts) if parts else F.lit("")


def greeting_or_default(greeting: Column, default: str = DEFAULT_GREETING) -> Column:
    """The stored greeting, or ``Customer`` when it is null; empty stays empty."""
    return F.coalesce(greeting, F.lit(default))


def html_escape(text: Column) -> Column:
    """Escape ``&`` (first), ``<`` and ``>``; quotes and line breaks stay."""
    escaped = F.replace(text, F.lit("&"), F.lit("&amp;"))
    escaped = F.replace(escaped, F.lit("<"), F.lit("&lt;"))
    return F.replace(escaped, F.lit(">"), F.lit("&gt;"))


def _values(balance: Column, greeting: Column, company: Column, date_label: Column | None = None):
    values = {
        "G": greeting,
        "B": format_money_raw(balance),
        "M": round_2dp(balance),
        "company": company,
    }
    if date_label is not None:
        values["date_label"] = date_label
    return values


def subject_raw(company: Column) -> Column:
    """Subject of the API (raw) channel."""
    return render(SUBJECT_RAW, {"company": company})


def subject_mime(company: Column) -> Column:
    """Subject of the SMTP (mime) channel."""
    return render(SUBJECT_MIME, {"company": company})


def subject_json(balance: Column, company: Column, date_label: Column) -> Column:
    """Subject of the JSON channel: date label and the balance at two decimals."""
    return render(SUBJECT_JSON, {"company": company, "date_label": date_label, "M": round_2dp(balance)})


def body_raw(greeting: Column, balance: Column) -> Column:
    """Plain-text body of the API channel, balance at four decimals."""
    return render(BODY_RAW, _values(balance, greeting_or_default(greeting), F.lit("")))


def body_mime(greeting: Column, balance: Column, company: Column) -> Column:
    """Plain-text body of the SMTP channel, balance at two decimals and a sign-off."""
    return render(BODY_MIME, _values(balance, greeting_or_default(greeting), company))


def body_html(greeting: Column, balance: Column, company: Column) -> Column:
    """HTML body of the JSON channel, greeting escaped, balance in bold."""
    return render(BODY_HTML, _values(balance, html_escape(greeting_or_default(greeting)), company))


# Reference SQL (DuckDB dialect) for the rendering queries over the balance
# query "debtors" and the schedule row of one run.
_DEBTORS = """
WITH debtors AS (
  SELECT ltrim(c.cu_id, ' ') AS cu_id, c.num, c.bill_name, c.greeting, c.email,
         CAST(SUM(i.inv_total) - SUM(i.inv_paid) AS DECIMAL(30,4)) AS balance_due
  FROM inv_head i JOIN bill_customer c ON i.inv_cu_id = c.cu_id
  WHERE i.inv_total > i.inv_paid AND c.p_grp_code = 'ECRE'
  GROUP BY c.cu_id, c.num, c.bill_name, c.greeting, c.email
  HAVING SUM(i.inv_total) - SUM(i.inv_paid) > 0)
"""

FORMAT_MONEY_2DP_SQL = _DEBTORS + """
SELECT *, '$' || CAST(round_even(balance_due, 2) AS VARCHAR) AS money FROM debtors
"""

FORMAT_MONEY_RAW_SQL = _DEBTORS + """
SELECT *, CAST(balance_due AS VARCHAR) AS balance_text FROM debtors
"""

RENDER_SUBJECT_SQL = _DEBTORS + """
SELECT d.*, 'Your Invoice from ' || r.company AS subject_raw,
       'Invoice from ' || r.company AS subject_mime,
       r.company || ' Statement ' || r.date_label || ' – Balance Due $'
         || CAST(round_even(d.balance_due, 2) AS VARCHAR) AS subject_json
FROM debtors d, (SELECT * FROM billing_run WHERE run_id = 'run-202702-json') r
"""

RENDER_TEXT_BODY_SQL = _DEBTORS + """
SELECT d.*,
  'Dear ' || coalesce(d.greeting, 'Customer') || ',' || chr(10) || chr(10)
    || 'Please find attached your invoice. Your current balance due is '
    || CAST(d.balance_due AS VARCHAR) || '.' || chr(10) || chr(10) || 'Thank you.' AS body_raw,
  coalesce(d.greeting, 'Customer') || ',' || chr(10) || chr(10)
    || 'Please find attached your invoice. Your current balance due is $'
    || CAST(round_even(d.balance_due, 2) AS VARCHAR) || '.' || chr(10) || chr(10)
    || 'Thank you,' || chr(10) || r.company || ' Team' AS body_mime
FROM debtors d, (SELECT * FROM billing_run WHERE run_id = 'run-202702-raw') r
"""

RENDER_HTML_BODY_SQL = _DEBTORS + """
SELECT d.*,
  '<p>Dear ' || replace(replace(replace(coalesce(d.greeting, 'Customer'), '&', '&amp;'),
                                '<', '&lt;'), '>', '&gt;')
    || '</p><p>Your ' || r.company || ' statement balance is <strong>$'
    || CAST(round_even(d.balance_due, 2) AS VARCHAR)
    || '</strong>. Please see your invoice attached.</p>' AS body_html
FROM debtors d, (SELECT * FROM billing_run WHERE run_id = 'run-202702-json') r
"""
