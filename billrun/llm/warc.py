"""Web archives of pages, read back through an index.

Each task writes archive files of its own, one compressed member for each record, and the
index of what it wrote: file, offset, length, URL and digest of every record.  A reader
selects rows of the index, sorts them by place and fetches neighbours with one read, so
that a few records cost a few short reads and all of them one pass over the files.

A payload that several pages share is stored once; the other pages refer to it.
"""

from __future__ import annotations

import base64
import datetime as dt
import hashlib
import urllib.parse
import uuid
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from billrun.llm.common import read, settle, utf8
from billrun.operators.skew import salted_join
from billrun.session import new_work_folder, qualified_path, store_filesystem

#: Smaller payloads are stored whole each time.
LEAST_SHARED = 1000
#: Bytes after which a task starts another file.
FILE_BYTES = 1 << 30
#: Records at most this far apart are fetched together, up to the second number of bytes.
GAP, READ_BYTES = 1 << 16, 1 << 23

INDEX = "page_id long, url string, file string, offset long, length long, payload_digest string, record_type string, refers_to long"
RECORD = "page_id long, record_type string, refers_to long, payload_bytes long, payload_digest string, payload binary"
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
#: First half of the record ids of pages; the second half is the page_id.
PAGE = 0x8D1C5F0E52B04A6B


def record_uri(page_id: int | None) -> str:
    low = uuid.uuid4().int if page_id is None else PAGE << 64 | page_id % (1 << 64)
    return f"<{uuid.UUID(int=low).urn}>"


def page_of(uri: str) -> int | None:
    """The page_id in a record id, if it has one."""
    value = uuid.UUID(uri.strip("<>")).int
    return int.from_bytes((value % (1 << 64)).to_bytes(8, "big"), "big", signed=True) if value >> 64 == PAGE else None


def _member(fields: dict[str, str], block: bytes) -> bytes:
    head = "".join(f"{name}: {value}\r\n" for name, value in fields.items() if value)
    packer = zlib.compressobj(wbits=31)
    text = f"WARC/1.1\r\n{head}Content-Length: {len(block)}\r\n\r\n".encode()
    return packer.compress(text + block + b"\r\n\r\n") + packer.flush()


def page_record(page_id: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None, date: str) -> bytes:
    """One page as a compressed record; one that refers to another page keeps only the HTTP headers."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    revisit = refers_to is not None
    fields = {
        "WARC-Type": "revisit" if revisit else "response",
        "WARC-Record-ID": record_uri(page_id),
        "WARC-Date": date,
        "WARC-Target-URI": urllib.parse.quote(url or "", safe=":/?#[]@!$&'()*+,;=%~"),
        "WARC-Payload-Digest": "sha1:" + base64.b32encode(bytes.fromhex(digest)).decode(),
        "WARC-Profile": SAME_PAYLOAD if revisit else "",
        "WARC-Refers-To": record_uri(refers_to) if revisit else "",
        "Content-Type": "application/http;msgtype=response",
    }
    return _member(fields, http if revisit else http + payload)


def _fields(head: bytes) -> dict[str, str]:
    lines = head.decode("utf-8", "replace").split("\r\n")[1:]
    return {name.lower(): value.strip() for name, _, value in (line.partition(":") for line in lines)}


def parse_record(member: bytes) -> tuple:
    """The columns of RECORD from a compressed record.

    A response's size and digest are those of the payload found; a revisit's are the ones it states.
    """
    head, _, rest = zlib.decompress(member, wbits=31).partition(b"\r\n\r\n")
    fields = _fields(head)
    http, _, payload = rest[: int(fields["content-length"])].partition(b"\r\n\r\n")
    page_id = page_of(fields["warc-record-id"])
    if fields["warc-type"] == "revisit":
        digest = base64.b32decode(fields["warc-payload-digest"].partition(":")[2]).hex()
        return page_id, "revisit", page_of(fields["warc-refers-to"]), int(_fields(http)["content-length"]), digest, None
    return page_id, fields["warc-type"], None, len(payload), hashlib.sha1(payload).hexdigest(), payload


def _revisits(pages: DataFrame) -> DataFrame:
    """``copy_id, copy_digest, refers_to`` of the pages whose payload is stored with another page."""
    long_ones = settle(pages.where(F.octet_length("payload") >= LEAST_SHARED).select("page_id", "digest"), "payload-digests")
    shared = long_ones.groupBy(F.col("digest").alias("shared")).agg(F.max("page_id").alias("refers_to"), F.count("*").alias("n")).where("n > 1")
    found = salted_join(long_ones, shared, "digest", "shared").where("page_id < refers_to")
    return found.select(F.col("page_id").alias("copy_id"), F.col("digest").alias("copy_digest"), "refers_to").distinct()


@dataclass(frozen=True)
class Archive:
    """Written archives: a table of records by place, and the folder of the files."""

    index: DataFrame
    folder: str


def write_archive(pages: DataFrame, path: str, file_bytes: int = FILE_BYTES) -> Archive:
    """Write a record for every row of ``pages`` (``page_id, url, html``) under ``path``, and the index.

    The payload is the html in UTF-8, empty for null.  Of pages with equal payloads of at
    least LEAST_SHARED bytes, the one with the largest page_id keeps it.  Rows that repeat
    that page_id keep it too, as do rows without page_id.  Other columns are ignored.

    A task that runs again writes new files; the index names only those of tasks that
    finished.
    """
    spark = pages.sparkSession
    folder, date = qualified_path(spark, f"{path}/files"), dt.datetime.now(dt.timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    pages = pages.select(F.col("page_id").cast("long"), "url", utf8("html").alias("payload")).withColumn("digest", F.sha1("payload"))
    revisits = _revisits(pages)
    pages = pages.join(revisits, (pages.page_id == revisits.copy_id) & (pages.digest == revisits.copy_digest), "left")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, base = store_filesystem(folder)
        out, name, files, at = None, "", 0, 0
        try:
            for batch in batches:
                rows = []
                for page_id, url, payload, digest, refers_to in zip(*(c.to_pylist() for c in batch.columns)):
                    if out is None:
                        store.create_dir(base, recursive=True)
                        name, files = f"{TaskContext.get().taskAttemptId():012d}-{files:04d}.warc.gz", files + 1
                        out = store.open_output_stream(f"{base}/{name}", compression=None)
                        info = {"WARC-Type": "warcinfo", "WARC-Record-ID": record_uri(None), "WARC-Date": date, "Content-Type": "application/warc-fields"}
                        at = out.write(_member(info, b"format: WARC File Format 1.1\r\n"))
                    size = out.write(page_record(page_id, url, payload, digest, refers_to, date))
                    rows.append((page_id, url, name, at, size, digest, "response" if refers_to is None else "revisit", refers_to))
                    at += size
                    if at >= file_bytes:
                        out.close()
                        out = None
                yield _batch(rows, INDEX)
        finally:
            if out is not None:
                out.close()

    index = pages.select("page_id", "url", "payload", "digest", "refers_to").mapInArrow(run, INDEX)
    index.write.parquet(f"{path}/index")
    return read_archive(spark, path)


def read_archive(spark: SparkSession, path: str) -> Archive:
    """The archive that ``write_archive`` wrote to ``path``."""
    return Archive(spark.read.schema(INDEX).parquet(f"{path}/index"), qualified_path(spark, f"{path}/files"))


def _batch(rows: list[tuple], schema: str) -> pa.RecordBatch:
    kinds = {"long": pa.int64(), "string": pa.string(), "binary": pa.binary()}
    fields = [field.split() for field in schema.split(", ")]
    columns = list(zip(*rows)) or [[]] * len(fields)
    return pa.RecordBatch.from_arrays([pa.array(c, kinds[kind]) for c, (_, kind) in zip(columns, fields)], [name for name, _ in fields])


def spans(places: list[tuple[str, int, int]]) -> Iterator[tuple[int, int]]:
    """Runs of ``(file, offset, length)``, in order of place, that one read each fetches: first and end."""
    first = 0
    for i in range(1, len(places) + 1):
        if i < len(places):
            (file, offset, length), (_, begin, _) = places[i], places[first]
            end = places[i - 1][1] + places[i - 1][2]
            if file == places[first][0] and offset - end <= GAP and offset + length - begin <= READ_BYTES:
                continue
        yield first, i
        first = i


def read_records(archive: Archive, selected: DataFrame | None = None, payloads: bool = True) -> DataFrame:
    """The records that ``selected``, rows of the archive's index, point to; all of them by default.

    Returns the columns of RECORD.  A revisit has no payload of its own; without
    ``payloads``, no record has.
    """
    places = (archive.index if selected is None else selected).select("file", "offset", "length")
    folder = archive.folder

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, base = store_filesystem(folder)
        name, source = None, None
        for batch in batches:
            rows = list(zip(*(c.to_pylist() for c in batch.columns)))
            for first, end in spans(rows):
                if rows[first][0] != name:
                    if source is not None:
                        source.close()
                    name = rows[first][0]
                    source = store.open_input_file(f"{base}/{name}")
                begin = rows[first][1]
                data = source.read_at(rows[end - 1][1] + rows[end - 1][2] - begin, begin)
                found = [parse_record(data[at - begin : at - begin + size]) for _, at, size in rows[first:end]]
                yield _batch(found if payloads else [(*r[:-1], None) for r in found], RECORD)
        if source is not None:
            source.close()

    parts = int(places.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return places.repartitionByRange(parts, "file", "offset").sortWithinPartitions("file", "offset").mapInArrow(run, RECORD)


def archive_pages(spark: SparkSession, folder: str) -> DataFrame:
    """All pages written to archives and read back: size, digest and kind of every record."""
    archive = write_archive(read(spark, folder, "pages"), new_work_folder(spark, "archive"))
    found = read_records(archive, payloads=False)
    return found.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
