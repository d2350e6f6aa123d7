"""Web pages in WARC archives, with an index for reading selected records.

Tasks write compressed archives, one gzip member per record, and report each
record's archive, offset, length, URL and digest. That index is stored first; a read
selects rows from it, sorts them by position and fetches neighbouring records in one
byte range. Archives lie on any file system that pyarrow can open.
"""

from __future__ import annotations

import hashlib
import time
import uuid
import zlib
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from permitmap.llm.texts import load, scratch_path, stored

# Payloads shorter than this are always written out.
REVISIT_BYTES = 1000
ARCHIVE_BYTES = 1 << 30
# Records with at most this gap between them are read together, up to RANGE_BYTES.
GAP_BYTES = 1 << 16
RANGE_BYTES = 1 << 23
# Compressed bytes that one task reads.
TASK_BYTES = 1 << 26

INDEX_SCHEMA = ("page_id bigint, url string, archive string, offset bigint, length bigint, "
                "payload_digest string, record_type string, refers_to bigint")
RECORD_SCHEMA = "page_id bigint, payload_bytes bigint, payload_digest string, record_type string, refers_to bigint"


def open_folder(uri: str) -> tuple[fs.FileSystem, str]:
    """The file system of a folder's URI or absolute path, and its path there."""
    if uri.startswith("file:"):
        uri = "/" + uri.removeprefix("file:").lstrip("/")
    return fs.FileSystem.from_uri(uri)


def arrow_batch(rows: list[tuple], schema: str) -> pa.RecordBatch:
    fields = [f.split() for f in schema.split(", ")]
    columns = zip(*rows, strict=True) if rows else [[]] * len(fields)
    kinds = {"bigint": pa.int64(), "string": pa.string()}
    return pa.RecordBatch.from_arrays([pa.array(c, kinds[k]) for c, (_, k) in zip(columns, fields, strict=True)], [n for n, _ in fields])


def record(page_id: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None, date: str) -> bytes:
    """A response record with its payload, or a revisit record without; ``date`` says when
    it was written (UTC)."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    lines = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
             f"WARC-Record-ID: <urn:page:{'' if page_id is None else page_id}>",
             f"WARC-Date: {date}",
             f"WARC-Target-URI: {quote(url or '', safe=':/?#[]@!$&()*+,;=%~')}",
             f"WARC-Payload-Digest: sha1:{digest}", "Content-Type: application/http; msgtype=response"]
    if refers_to is not None:
        lines += ["WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest", f"WARC-Refers-To: <urn:page:{refers_to}>"]
    return "\r\n".join([*lines, f"Content-Length: {len(block)}", "", ""]).encode() + block + b"\r\n\r\n"


def parse(data: bytes) -> tuple:
    """``RECORD_SCHEMA`` values of one record; a revisit has no payload length yet."""
    head, _, rest = data.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    number = lambda name: int(x) if (x := fields.get(name, "").removeprefix("<urn:page:").removesuffix(">")) else None
    if fields["WARC-Type"] == "revisit":
        return number("WARC-Record-ID"), None, fields["WARC-Payload-Digest"].removeprefix("sha1:"), "revisit", number("WARC-Refers-To")
    payload = rest[:int(fields["Content-Length"])].partition(b"\r\n\r\n")[2]
    return number("WARC-Record-ID"), len(payload), hashlib.sha1(payload).hexdigest(), "response", None


def payload_of(html: str = "html") -> Column:
    """A page's payload: its UTF-8 bytes, none for null."""
    return F.coalesce(F.encode(html, "UTF-8"), F.lit(b""))


def revisits(pages: DataFrame, least: int = REVISIT_BYTES) -> DataFrame:
    """``(page_id, digest, refers_to)`` for pages that repeat another one's payload.

    Of equal payloads of at least ``least`` bytes, the one with the largest id is kept.
    """
    payload = payload_of()
    narrow = stored(pages.where("page_id IS NOT NULL").select("page_id", F.octet_length(payload).alias("size"), F.sha1(payload).alias("digest"))
                    .where(F.col("size") >= least), "payloads")
    kept = narrow.groupBy("digest", "size").agg(F.max("page_id").alias("refers_to"), F.count(F.lit(1)).alias("n")).where("n > 1").drop("n")
    # Stored on its own, so that a payload with very many copies can be split in the join.
    return narrow.join(stored(kept, "kept"), ["digest", "size"]).where("page_id <> refers_to").select("page_id", "digest", "refers_to").distinct()


def write_archives(pages: DataFrame, folder: str) -> DataFrame:
    """Write a record for every row of ``pages(page_id, url, html)``; returns the index.

    A null ``html`` is an empty payload, a null ``url`` an empty one. Pages without an id
    are written as responses, pages that share an id each by their own payload. Archives
    that a failed task leaves behind are in no index.
    """
    joined = pages.select("page_id", "url", "html", F.sha1(payload_of()).alias("digest")).join(revisits(pages), ["page_id", "digest"], "left")
    joined = joined.select("page_id", "url", "html", "digest", "refers_to")
    date = time.strftime("%Y-%m-%dT%H:%M:%SZ", time.gmtime())

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = open_folder(folder)
        store.create_dir(path, recursive=True)
        stream, name, offset = None, "", 0
        for batch in batches:
            rows = []
            for page_id, url, html, digest, target in ((x.as_py() for x in row) for row in zip(*batch.columns, strict=True)):
                payload = (html or "").encode()
                if stream is None or offset > ARCHIVE_BYTES:
                    if stream is not None:
                        stream.close()
                    name, offset = f"pages-{uuid.uuid4().hex}.warc.gz", 0
                    stream = store.open_output_stream(f"{path}/{name}", compression=None)
                packer = zlib.compressobj(4, wbits=31)
                member = packer.compress(record(page_id, url, payload, digest, target, date)) + packer.flush()
                stream.write(member)
                rows.append((page_id, url, name, offset, len(member), digest, "response" if target is None else "revisit", target))
                offset += len(member)
            yield arrow_batch(rows, INDEX_SCHEMA)
        if stream is not None:
            stream.close()

    return stored(joined.mapInArrow(write, INDEX_SCHEMA), "index")


def ranges(positions: list[tuple[int, int]]) -> Iterator[list[tuple[int, int]]]:
    """Ascending ``(offset, length)`` pairs in groups to be read at once."""
    group: list[tuple[int, int]] = []
    for offset, length in positions:
        if group and (offset - sum(group[-1]) > GAP_BYTES or offset + length - group[0][0] > RANGE_BYTES):
            yield group
            group = []
        group.append((offset, length))
    if group:
        yield group


def read_records(selected: DataFrame, folder: str) -> DataFrame:
    """The records that ``selected`` rows of an index point at (``RECORD_SCHEMA``).

    Lengths and digests are taken from the payloads read. A revisit gets its length from
    the response it refers to, if that is selected too, else null.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = open_folder(folder)
        for batch in batches:
            wanted: dict[str, list[tuple[int, int]]] = {}
            for name, offset, length in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                wanted.setdefault(name, []).append((offset, length))
            for name, positions in wanted.items():
                with store.open_input_file(f"{path}/{name}") as archive:
                    for group in ranges(positions):
                        first = group[0][0]
                        data = archive.read_at(sum(group[-1]) - first, first)
                        yield arrow_batch([parse(zlib.decompress(data[o - first:o - first + n], 31)) for o, n in group], RECORD_SCHEMA)

    # Tasks by the bytes they will fetch; the index rows themselves are few.
    places = selected.select("archive", "offset", "length")
    tasks = max(selected.sparkSession.sparkContext.defaultParallelism, (places.agg(F.sum("length")).first()[0] or 0) // TASK_BYTES)
    places = places.repartitionByRange(tasks, "archive", "offset").sortWithinPartitions("archive", "offset")
    records = stored(places.mapInArrow(read, RECORD_SCHEMA), "records")
    responses = (records.where("record_type = 'response'").groupBy("page_id", "payload_digest").agg(F.max("payload_bytes").alias("full"))
                 .selectExpr("page_id AS refers_to", "payload_digest", "full"))
    repeats = records.where("record_type = 'revisit'").drop("payload_bytes").join(stored(responses, "responses"), ["refers_to", "payload_digest"], "left")
    order = ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"]
    return records.where("record_type = 'response'").select(order).unionByName(repeats.withColumnRenamed("full", "payload_bytes").select(order))


def archived_pages(spark: SparkSession, location: str, folder: str | None = None) -> DataFrame:
    """Archive every page below ``folder`` and read all records back.

    Without ``folder`` the archives go to the shared checkpoint folder.
    """
    folder = folder or scratch_path(spark, "archives")
    return read_records(write_archives(load(spark, location, "pages"), folder), folder)
