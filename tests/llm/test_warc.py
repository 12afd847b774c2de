"""Web archives: exact round trips, shared payloads and short reads."""

from __future__ import annotations

import gzip
import hashlib

import pytest

from billrun.llm import warc
from billrun.llm.warc import page_of, read_archive, read_records, record_uri, spans, write_archive

LONG = "<p>é \r\n\r\n text</p>" * 100
PAGES = [
    (1, "http://a.example/1", LONG), (5, "http://a.example/ü x\r\nWARC-Type: evil", LONG), (3, None, LONG), (2, "u", None), (4, "u", ""),
    (6, "u", "short"), (7, "u", "short"), (8, "u", "x" * 999), (9, "u", "x" * 999), (10, "u", "y" * 1000), (-11, "u", "y" * 1000),
    (12, "u", "z" * 3_000_000), (None, "u", LONG), (None, None, None), (2**62, "u", "last"),
]


def pages_of(spark, rows):
    return spark.createDataFrame([(*r, "clash") for r in rows], "page_id long, url string, html string, digest string").repartition(3)


def expected(rows):
    largest = {}
    for page_id, _, html in rows:
        largest[html] = max(largest.get(html, page_id), page_id, key=lambda i: (i is not None, i))
    out = []
    for page_id, _, html in rows:
        data = (html or "").encode()
        revisit = len(data) >= 1000 and page_id is not None and page_id < largest[html]
        out.append((page_id, len(data), hashlib.sha1(data).hexdigest(), "revisit" if revisit else "response", largest[html] if revisit else None))
    return sorted(out, key=str)


@pytest.mark.parametrize("file_bytes", [1 << 30, 500])
def test_round_trip(spark, scratch, file_bytes):
    write_archive(pages_of(spark, PAGES), f"{scratch}/a", file_bytes)
    got = read_records(read_archive(spark, f"{scratch}/a")).collect()
    assert sorted([(r.page_id, r.payload_bytes, r.payload_digest, r.record_type, r.refers_to) for r in got], key=str) == expected(PAGES)
    texts = {p[0]: p[2] for p in PAGES if p[0] is not None}
    for r in got:
        if r.page_id is not None:
            assert r.payload == ((texts[r.page_id] or "").encode() if r.record_type == "response" else None)


def test_files_are_plain_archives(spark, scratch):
    archive = write_archive(pages_of(spark, PAGES), f"{scratch}/a")
    store, base = warc.store_filesystem(archive.folder)
    files = sorted({r.file for r in archive.index.collect()})
    text = b"".join(gzip.decompress(store.open_input_file(f"{base}/{f}").read()) for f in files)
    assert text.count(b"WARC/1.1\r\n") == len(PAGES) + len(files) and b"\r\nWARC-Type: evil" not in text


def test_selected_records(spark, scratch):
    archive = write_archive(pages_of(spark, PAGES), f"{scratch}/a")
    got = read_records(archive, archive.index.where("page_id in (6, 12)")).collect()
    assert sorted((r.page_id, len(r.payload)) for r in got) == [(6, 5), (12, 3_000_000)]
    # What an executor that was lost had begun to write is in no index.
    store, base = warc.store_filesystem(archive.folder)
    with store.open_output_stream(f"{base}/999-0000.warc.gz", compression=None) as lost:
        lost.write(b"half a rec")
    assert read_records(archive).count() == len(PAGES)


def test_neighbours_are_read_together():
    near = [("a", 0, 10), ("a", 10, 5), ("a", 20, 5), ("a", 25 + warc.GAP + 1, 5), ("b", 0, 7), ("b", 7, warc.READ_BYTES)]
    assert list(spans(near)) == [(0, 3), (3, 4), (4, 5), (5, 6)] and list(spans([])) == []


def test_record_ids():
    assert [page_of(record_uri(i)) for i in (0, 7, -7, 2**63 - 1, -(2**63), None)] == [0, 7, -7, 2**63 - 1, -(2**63), None]


def test_many_copies_and_no_pages(spark, scratch):
    rows = [(i, "u", LONG if i % 3 else f"{LONG}{i}") for i in range(900)] + [(899, "again", LONG)]
    got = read_records(write_archive(pages_of(spark, rows), f"{scratch}/a"), payloads=False)
    assert sorted([(r.page_id, r.payload_bytes, r.payload_digest, r.record_type, r.refers_to) for r in got.collect()], key=str) == expected(rows)
    assert read_records(write_archive(pages_of(spark, rows[:0]), f"{scratch}/b")).count() == 0
