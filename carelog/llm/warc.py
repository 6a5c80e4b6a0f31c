"""Web archives in WARC format, written and read by many tasks.

Writing makes the index first: one row for each record with its archive, offset and length, page,
url and payload digest. Reading starts from index rows: whoever wants some records filters the
index, and each task reads its archives front to back, with neighbouring records in one read.

A payload that several pages share is stored once, with the smallest page id; the others revisit it.
"""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator
from datetime import datetime, timezone

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carelog.llm.storage import stored
from carelog.session import fresh_dir

#: An archive is closed once it is this long.
ARCHIVE_BYTES = 256 << 20
#: Records at most this far apart are read together, up to a read of READ_BYTES.
GAP_BYTES = 64 << 10
READ_BYTES = 8 << 20
#: Bytes of records that one task reads on average.
TASK_BYTES = 32 << 20

INDEX = ("archive string, offset long, length long, page_id long, url string, digest string, "
         "record_type string")
RECORDS = ("page_id long, url string, record_type string, refers_to long, payload_digest string, "
           "payload_bytes long, payload binary")


def base32_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def storage_of(path: str) -> tuple[fs.FileSystem, str]:
    """The file system that holds ``path``, and the path within it."""
    return fs.FileSystem.from_uri(path) if ":/" in path else (fs.LocalFileSystem(), path)


def record_id(page_id: int | None) -> str:
    return f"<urn:page:{'' if page_id is None else page_id}>"


def warc_record(page_id: int | None, url: str | None, payload: bytes, digest: str,
                first: int | None, date: str) -> bytes:
    """One compressed record. With ``first`` it is a revisit of that page's response and leaves the
    payload out; its HTTP header still gives the payload's length."""
    http = (f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
            f"Content-Length: {len(payload)}\r\n\r\n").encode()
    block = http if first is not None else http + payload
    head = ["WARC/1.1", f"WARC-Type: {'response' if first is None else 'revisit'}",
            f"WARC-Record-ID: {record_id(page_id)}", f"WARC-Date: {date}",
            "Content-Type: application/http; msgtype=response",
            f"WARC-Payload-Digest: sha1:{digest}", f"Content-Length: {len(block)}"]
    if url is not None:
        # a line break would end the field
        head.append("WARC-Target-URI: " + re.sub(
            r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", url))
    if first is not None:
        head += [f"WARC-Refers-To: {record_id(first)}",
                 "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    packer = zlib.compressobj(6, zlib.DEFLATED, 31)
    return (packer.compress("\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n")
            + packer.flush())


def read_record(data: bytes) -> dict:
    """A compressed record as a row of ``RECORDS``; a revisit has no payload."""
    head, _, rest = zlib.decompress(data, 31).partition(b"\r\n\r\n")
    field = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    block = rest[:int(field["Content-Length"])]
    http, _, payload = block.partition(b"\r\n\r\n")
    size = int(re.search(rb"Content-Length: (\d+)", http)[1])
    page = lambda name: int(n) if (n := field.get(name, "")[len("<urn:page:"):-1]) else None
    digest = field["WARC-Payload-Digest"].removeprefix("sha1:")
    revisit = field["WARC-Type"] == "revisit"
    if not revisit and (len(payload) != size or base32_digest(payload) != digest):
        raise ValueError(f"damaged record {field['WARC-Record-ID']}")
    return {"page_id": page("WARC-Record-ID"), "url": field.get("WARC-Target-URI"),
            "record_type": field["WARC-Type"], "refers_to": page("WARC-Refers-To"),
            "payload_digest": digest, "payload_bytes": size,
            "payload": None if revisit else payload}


def with_first_copy(pages: DataFrame, page_id: str, payload: Column, least: int) -> DataFrame:
    """``pages`` with ``first``: the smallest id among pages with an equal payload of at least
    ``least`` bytes, or null where that is the page's own or no other page has the payload."""
    marked = pages.withColumn("sha1", F.when(F.octet_length(payload) >= least, F.sha1(payload)))
    shared = stored(
        marked.where("sha1 is not null").groupBy("sha1")
        .agg(F.min(page_id).alias("first"), F.count("*").alias("n")).where("n > 1").drop("n"),
        "payloads")
    return (marked.join(shared, "sha1", "left")
            .withColumn("first", F.when(F.col("first") < F.col(page_id), F.col("first")))
            .drop("sha1"))


def write_archives(pages: DataFrame, page_id: str = "page_id", url: str = "url",
                   html: str = "html", least_shared: int = 0,
                   folder: str | None = None) -> DataFrame:
    """Writes a record for each page and returns the index.

    A null page is an empty one. Pages without an id get records without one and never count as
    the first copy. Rows that repeat both the id and the payload of the first copy are responses like it. Archives go to ``folder``, by default a new one under the cluster's shared
    folder; each attempt of a task writes files of its own, and the index, itself a written table,
    names only those of tasks that ended well.
    """
    spark = pages.sparkSession
    folder = folder or fresh_dir(spark, "archives")
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    rows = with_first_copy(
        pages.select(F.col(page_id).cast("long").alias("page_id"), F.col(url).alias("url"),
                     F.coalesce(F.col(html), F.lit("")).alias("html")),
        "page_id", F.col("html"), least_shared)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = storage_of(folder)
        store.create_dir(root, recursive=True)
        file, name, offset = None, None, 0
        try:
            for batch in batches:
                index = []
                for page, address, text, first in zip(*(
                        batch[c] for c in ("page_id", "url", "html", "first"))):
                    if file is None or offset >= ARCHIVE_BYTES:
                        if file is not None:
                            file.close()
                        name, offset = f"{uuid.uuid4().hex}.warc.gz", 0
                        file = store.open_output_stream(f"{root}/{name}", compression=None)
                    body = text.as_py().encode()
                    digest, first = base32_digest(body), first.as_py()
                    record = warc_record(page.as_py(), address.as_py(), body, digest, first, date)
                    file.write(record)
                    index.append((f"{folder}/{name}", offset, len(record), page.as_py(),
                                  address.as_py(), digest,
                                  "response" if first is None else "revisit"))
                    offset += len(record)
                if index:
                    yield pa.record_batch([pa.array(c) for c in zip(*index)], names=[
                        field.split()[0] for field in INDEX.split(", ")])
        finally:
            if file is not None:
                file.close()

    columns = rows.select("page_id", "url", "html", "first")
    return stored(columns.mapInArrow(write, INDEX), "index")


def joined_reads(rows: list[tuple[str, int, int]]) -> Iterator[tuple[str, int, int, list]]:
    """Byte ranges (archive, start, end) that cover sorted records, with the records in each."""
    group: list[tuple[str, int, int]] = []
    for row in rows:
        if group and (row[0] != group[0][0] or row[1] > sum(group[-1][1:]) + GAP_BYTES
                      or row[1] + row[2] > group[0][1] + READ_BYTES):
            yield group[0][0], group[0][1], sum(group[-1][1:]), group
            group = []
        group.append(row)
    if group:
        yield group[0][0], group[0][1], sum(group[-1][1:]), group


def read_archives(index: DataFrame) -> DataFrame:
    """The records that rows of an index name, with their payloads: see ``RECORDS``. Payloads are
    checked against their digests; revisits have none and give their response's page id. White space
    in urls comes back percent-encoded."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([("page_id", pa.int64()), ("url", pa.string()),
                            ("record_type", pa.string()), ("refers_to", pa.int64()),
                            ("payload_digest", pa.string()), ("payload_bytes", pa.int64()),
                            ("payload", pa.binary())])
        for batch in batches:
            rows = list(zip(*(batch[c].to_pylist() for c in ("archive", "offset", "length"))))
            for archive, start, end, group in joined_reads(rows):
                store, path = storage_of(archive)
                with store.open_input_file(path) as file:
                    file.seek(start)
                    data = file.read(end - start)
                yield pa.RecordBatch.from_pylist(
                    [read_record(data[offset - start:offset - start + length])
                     for _, offset, length in group], schema)

    # an archive has a bounded size, so the records of one are no hot group
    size = index.agg(F.sum("length")).first()[0] or 0
    ranges = index.select("archive", "offset", "length").repartition(
        1 + size // TASK_BYTES, "archive")
    return ranges.sortWithinPartitions("archive", "offset").mapInArrow(read, RECORDS)
