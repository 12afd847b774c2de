"""The text-log parser against a line-by-line Python parser of the same rules."""

from __future__ import annotations

import datetime as dt
import re

import pandas as pd
import pytest

from billrun import schemas
from billrun.operators import text_log as TL
from tests.conftest import store

STAMP = re.compile(r"^(\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2},\d{3}) - ([A-Z]+) - (.*)$", re.S)
FORMS = [
    ("sent", re.compile(r"^Email sent to (.*?) for cu_id (.*)$", re.S), 2, 1),
    ("failed", re.compile(r"^Failed to send email to (.*?) for cu_id (.*?): (.*)$", re.S), 2, 1),
    ("missing_statement", re.compile(r"^PDF not found for cu_id (.*?): (.*)$", re.S), 1, None),
]


def brute_force(lines: pd.DataFrame) -> list[tuple]:
    out = []
    for file_name, group in lines.groupby("file_name"):
        entry = None
        for line_no, line in sorted(zip(group.line_no, group.line)):
            if line.endswith("\r"):
                line = line[:-1]
            m = STAMP.match(line)
            if m:
                if entry:
                    out.append(entry)
                entry = [file_name, line_no, m.group(1), m.group(2), m.group(3)]
            elif entry:
                entry[4] += "\n" + line
        if entry:
            out.append(entry)
    rows = []
    for file_name, line_no, stamp, level, message in out:
        ts = dt.datetime.strptime(stamp, "%Y-%m-%d %H:%M:%S,%f")
        status = cu = rcpt = None
        for name, form, cu_group, rcpt_group in FORMS:
            m = form.match(message)
            if m:
                status, cu = name, m.group(cu_group)
                rcpt = m.group(rcpt_group) if rcpt_group else None
                break
        rows.append((file_name, line_no, ts, level, message, status, cu, rcpt))
    return sorted(rows, key=repr)


@pytest.mark.parametrize("folder,block", [("sf0.01", TL.BLOCK_LINES), ("odd", 3), ("sf0.001", 2)])
def test_ingest_matches_line_by_line_parser(spark, folder, block):
    path = f"{store(folder)}/mail_log_text.parquet"
    lines = spark.read.schema(schemas.MAIL_LOG_TEXT).parquet(path)
    got = sorted((tuple(r) for r in TL.ingest_text_log(lines, block).collect()), key=repr)
    assert got == brute_force(pd.read_parquet(path))


def test_continuations_torn_lines_and_leading_junk(spark):
    # made-up log lines for the test
    rows = [
        ("/logs/h1/email_log_20250105.txt", 1, "junk before the first entry"),
        ("/logs/h1/email_log_20250105.txt", 2, "2025-01-05 21:30:06,941 - ERROR - Failed to send email to a@example.com for cu_id 12: boom\r"),
        ("/logs/h1/email_log_20250105.txt", 3, "Traceback line one\r"),
        ("/logs/h1/email_log_20250105.txt", 4, "  line two"),
        ("/logs/h1/email_log_20250105.txt", 5, "2025-01-05 21:30:07,001 - INFO - Email sent to b@example.com for cu_id 13"),
        ("/logs/h1/email_log_20250105.txt", 6, "2025-01-05 21:30:07,001 - INFO - Email sent to b@example.com for cu_id 13"),
        ("/logs/h1/email_log_20250105.txt", 7, "2025-01-05 21:3"),
    ]
    lines = spark.createDataFrame(rows, schemas.MAIL_LOG_TEXT)
    got = {r.line_no: r for r in TL.ingest_text_log(lines, 2).collect()}
    assert sorted(got) == [2, 5, 6]
    assert got[2].message == "Failed to send email to a@example.com for cu_id 12: boom\nTraceback line one\n  line two"
    assert (got[2].status, got[2].cu_id, got[2].recipient) == ("failed", "12", "a@example.com")
    assert got[6].message.endswith("cu_id 13\n2025-01-05 21:3")
    assert got[5].ts == dt.datetime(2025, 1, 5, 21, 30, 7, 1000)
    counts = TL.legacy_log_send_counts(TL.ingest_text_log(lines)).collect()
    assert [(c.host, c.log_day, c.entries, c.sent, c.failed, c.errors) for c in counts] == [
        ("h1", "20250105", 3, 2, 1, 1)]
