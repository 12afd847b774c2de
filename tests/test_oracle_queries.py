"""Every query with reference SQL matches it on the small stores and the odd rows."""

from __future__ import annotations

import pytest

from billrun.functions import encoding as ENC
from billrun.functions import ids as IDS
from billrun.functions import render as REN
from billrun.operators import audit as AUD
from billrun.operators import balances as BAL
from billrun.operators import disputes as DIS
from billrun.operators import log_reports as LOG
from billrun.operators import matching as MAT
from billrun.plans import jobs
from tests.conftest import store
from tests.oracle import assert_same

CASES = {
    "balance_due": (jobs.balance_due, BAL.BALANCE_DUE_SQL),
    "agg_customer_totals": (jobs.agg_customer_totals, BAL.AGG_CUSTOMER_TOTALS_SQL),
    "agg_balance_due": (jobs.agg_balance_due, BAL.AGG_BALANCE_DUE_SQL),
    "having_positive_balance": (jobs.having_positive_balance, BAL.HAVING_POSITIVE_BALANCE_SQL),
    "filter_open_invoices": (jobs.filter_open_invoices, BAL.FILTER_OPEN_INVOICES_SQL),
    "filter_customer_group": (jobs.filter_customer_group, BAL.FILTER_CUSTOMER_GROUP_SQL),
    "project_customer_fields": (jobs.project_customer_fields, BAL.PROJECT_CUSTOMER_FIELDS_SQL),
    "join_invoice_customer": (jobs.join_invoice_customer, BAL.JOIN_INVOICE_CUSTOMER_SQL),
    "override_recipient": (jobs.override_recipient, BAL.OVERRIDE_RECIPIENT_SQL),
    "trim_customer_id": (jobs.trim_customer_id, BAL.TRIM_CUSTOMER_ID_SQL),
    "balance_aging": (jobs.balance_aging, BAL.BALANCE_AGING_SQL),
    "statement_path": (jobs.statement_path, IDS.STATEMENT_PATH_SQL),
    "attachment_name": (jobs.attachment_name, IDS.ATTACHMENT_NAME_SQL),
    "log_day_key": (jobs.log_day_key, IDS.LOG_DAY_KEY_SQL),
    "format_money_2dp": (jobs.format_money_2dp, REN.FORMAT_MONEY_2DP_SQL),
    "format_money_raw": (jobs.format_money_raw, REN.FORMAT_MONEY_RAW_SQL),
    "render_subject": (jobs.render_subject, REN.RENDER_SUBJECT_SQL),
    "render_text_body": (jobs.render_text_body, REN.RENDER_TEXT_BODY_SQL),
    "render_html_body": (jobs.render_html_body, REN.RENDER_HTML_BODY_SQL),
    "scan_statement_index": (jobs.scan_statement_index, MAT.SCAN_STATEMENT_INDEX_SQL),
    "filter_deliverable": (jobs.filter_deliverable, MAT.FILTER_DELIVERABLE_SQL),
    "semi_join_has_statement": (jobs.semi_join_has_statement, MAT.SEMI_JOIN_HAS_STATEMENT_SQL),
    "anti_join_missing_statement": (jobs.anti_join_missing_statement, MAT.ANTI_JOIN_MISSING_STATEMENT_SQL),
    "join_statement_content": (jobs.join_statement_content, MAT.JOIN_STATEMENT_CONTENT_SQL),
    "classify_recipients": (jobs.classify_recipients, MAT.CLASSIFY_RECIPIENTS_SQL),
    "invalid_header_rows": (jobs.invalid_header_rows, MAT.INVALID_HEADER_ROWS_SQL),
    "run_readiness_summary": (jobs.run_readiness_summary, MAT.RUN_READINESS_SUMMARY_SQL),
    "unclaimed_statements": (jobs.unclaimed_statements, MAT.UNCLAIMED_STATEMENTS_SQL),
    "encode_attachment_flat": (jobs.encode_attachment_flat, ENC.ENCODE_ATTACHMENT_FLAT_SQL),
    "encode_attachment_mime": (jobs.encode_attachment_mime, ENC.ENCODE_ATTACHMENT_MIME_SQL),
    "encode_message_urlsafe": (jobs.encode_message_urlsafe, ENC.ENCODE_MESSAGE_URLSAFE_SQL),
    "format_log_line": (jobs.format_log_line, LOG.FORMAT_LOG_LINE_SQL),
    "run_summary": (jobs.run_summary, LOG.RUN_SUMMARY_SQL),
    "latest_status_per_customer": (jobs.latest_status_per_customer, LOG.LATEST_STATUS_PER_CUSTOMER_SQL),
    "resend_candidates": (jobs.resend_candidates, LOG.RESEND_CANDIDATES_SQL),
    "unreached_debtors": (jobs.unreached_debtors, LOG.UNREACHED_DEBTORS_SQL),
    "run_to_run_changes": (jobs.run_to_run_changes, LOG.RUN_TO_RUN_CHANGES_SQL),
    "delivery_daily_counts": (jobs.delivery_daily_counts, LOG.DELIVERY_DAILY_COUNTS_SQL),
    "delivery_failures": (jobs.delivery_failures, LOG.DELIVERY_FAILURES_SQL),
    "dedupe_delivery_log": (jobs.dedupe_delivery_log, LOG.DEDUPE_DELIVERY_LOG_SQL),
    "duplicate_customer_ids": (jobs.duplicate_customer_ids, AUD.DUPLICATE_CUSTOMER_IDS_SQL),
    "orphan_invoices": (jobs.orphan_invoices, AUD.ORPHAN_INVOICES_SQL),
    "ignored_credits": (jobs.ignored_credits, AUD.IGNORED_CREDITS_SQL),
    "invoice_status_counts": (jobs.invoice_status_counts, AUD.INVOICE_STATUS_COUNTS_SQL),
    "balance_by_group": (jobs.balance_by_group, AUD.BALANCE_BY_GROUP_SQL),
    "address_problems": (jobs.address_problems, AUD.ADDRESS_PROBLEMS_SQL),
    "balance_statement_lines": (jobs.balance_statement_lines, DIS.BALANCE_LINES_SQL),
    "overstated_balances": (jobs.overstated_balances, DIS.OVERSTATED_BALANCES_SQL),
    "sent_statement_copies": (jobs.sent_statement_copies, DIS.SENT_COPIES_SQL),
    "check_month_statements": (jobs.check_month_statements, DIS.SUSPECT_STATEMENTS_SQL),
    "outdated_statements": (jobs.outdated_statements, DIS.OUTDATED_STATEMENTS_SQL),
    "unbilled_debts": (jobs.unbilled_debts, DIS.UNBILLED_DEBTS_SQL),
    "run_send_pace": (jobs.run_send_pace, DIS.SEND_PACE_SQL),
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_query_matches_reference_sql(spark, name, folder):
    job, sql = CASES[name]
    path = store(folder)
    assert_same(job(spark, path), sql, path)
