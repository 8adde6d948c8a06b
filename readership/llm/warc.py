"""Write web pages to WARC archives and read them back.

An archive is a file of records, each its own gzip member, so that reading can start at any
record. A page is a ``response`` record with the HTTP header and the page's bytes. Of equal
payloads of at least ``REVISIT_FROM`` bytes only the record of the largest id holds them; the
others are ``revisit`` records that refer to it.

The reader goes through an archive once: it decompresses one member at a time, piece by piece,
takes header and content by their stated lengths, and verifies every payload digest. A record
that is cut short or altered raises an error.

Every task writes archives of its own, under a name that no other attempt uses, through Arrow's
file systems, so the folder may lie in any store that these open. Only archives of tasks that
succeeded are listed, and thus read.

Rules: a null page has an empty payload, a null or odd URL is percent-encoded. Rows without an
id are written as responses. An empty table gives an empty result.
"""

from __future__ import annotations

import base64
import hashlib
import re
import zlib
from collections.abc import Iterator
from typing import BinaryIO
from urllib.parse import quote, unquote
from uuid import uuid4

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from readership.llm.rows import keep, slices, table
from readership.session import shared_dir

REVISIT_FROM = 1000
ARCHIVE_BYTES = 1 << 30
#: Tasks that read archives, at most; with more archives each task reads several.
MOST_TASKS = 10_000
_READ = 1 << 18
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def record(id: object, url: str | None, payload: bytes, refers_to: object, date: str) -> bytes:
    """One record as a gzip member. With ``refers_to`` it is a revisit without the payload."""
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    lines = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}", f"WARC-Record-ID: {_urn(id)}", f"WARC-Date: {date}",
             f"WARC-Target-URI: {quote(url or '', safe=':/?#[]@!$&()*+,;=%~')}", "Content-Type: application/http; msgtype=response",
             f"WARC-Payload-Digest: sha1:{digest}", f"Content-Length: {len(block)}"]
    if refers_to is not None:
        lines += [f"WARC-Refers-To: {_urn(refers_to)}", f"WARC-Profile: {_PROFILE}"]
    squeeze = zlib.compressobj(6, zlib.DEFLATED, 31)
    return squeeze.compress("\r\n".join(lines).encode() + b"\r\n\r\n") + squeeze.compress(block + b"\r\n\r\n") + squeeze.flush()


def _store(folder: str) -> tuple[fs.FileSystem, str]:
    """The file system and path of a folder; Arrow knows S3 only by the scheme ``s3``."""
    return fs.FileSystem.from_uri(re.sub("^s3[an]:", "s3:", folder))


def _urn(id: object) -> str:
    return f"<urn:page:{'' if id is None else quote(str(id), safe='')}>"


def _id(urn: str | None) -> str | None:
    return unquote(urn[len("<urn:page:"):-1]) or None if urn else None


def fields(header: bytes) -> dict[str, str]:
    """A header's values by lower-case name, and its first line under ''."""
    first, *lines = header.decode("utf-8").strip("\r\n").split("\r\n")
    return {"": first} | {name.strip().lower(): value.strip() for name, _, value in (line.partition(":") for line in lines)}


class _Member:
    """The content of the next gzip member of a file, decompressed as it is asked for."""

    def __init__(self, file: BinaryIO, rest: bytes):
        self.file, self.rest, self.ready, self.inflate = file, rest, bytearray(), zlib.decompressobj(31)

    def _more(self) -> bool:
        if self.inflate.eof:
            return False
        piece = self.rest or self.file.read(_READ)
        if not piece:
            raise ValueError("the archive ends inside a record")
        self.ready += self.inflate.decompress(piece, _READ)
        self.rest = self.inflate.unconsumed_tail or self.inflate.unused_data
        return True

    def take(self, size: int) -> bytes:
        while len(self.ready) < size:
            if not self._more():
                raise ValueError("a record is shorter than its stated length")
        taken = bytes(self.ready[:size])
        del self.ready[:size]
        return taken

    def header(self) -> dict[str, str]:
        """The fields up to the first empty line."""
        while (end := self.ready.find(b"\r\n\r\n")) < 0:
            if not self._more():
                raise ValueError("a record's header has no end")
        return fields(self.take(end + 4))

    def close(self) -> bytes:
        """Check that the record ends here; returns what was read of the next ones."""
        if self.take(4) != b"\r\n\r\n" or self._tail():
            raise ValueError("a record is longer than its stated length")
        return self.rest

    def _tail(self) -> int:
        while self._more():
            pass
        return len(self.ready)


def read(file: BinaryIO) -> Iterator[dict]:
    """The records of an archive in order, with verified digests."""
    rest = b""
    while rest := rest or file.read(_READ):
        member = _Member(file, rest)
        head = member.header()
        if not head[""].startswith("WARC/1."):
            raise ValueError(f"not a WARC record: {head['']!r}")
        http, _, payload = member.take(int(head["content-length"])).partition(b"\r\n\r\n")
        size = int(fields(http)["content-length"])
        digest = base64.b32decode(head["warc-payload-digest"].removeprefix("sha1:"))
        whole = head["warc-type"] == "response"
        if whole and (len(payload) != size or hashlib.sha1(payload).digest() != digest):
            raise ValueError(f"the payload of {head['warc-record-id']} does not match its digest")
        rest = member.close()
        yield {"id": _id(head["warc-record-id"]), "url": unquote(head["warc-target-uri"]), "record_type": head["warc-type"],
               "payload_bytes": size, "payload_digest": digest.hex(), "refers_to": _id(head.get("warc-refers-to")), "payload": payload if whole else None}


def write_archives(pages: DataFrame, folder: str, id: str = "page_id", url: str = "url", html: str = "html",
                   date: str = "1970-01-01T00:00:00Z", archive_bytes: int = ARCHIVE_BYTES) -> DataFrame:
    """Write all pages to new archives in ``folder``; returns their ``path`` and ``records``."""
    rows = pages.select(F.col(id).alias("id"), F.col(url).cast("string").alias("url"), F.coalesce(F.col(html).cast("string"), F.lit("")).alias("html"))
    rows = rows.withColumn("same", F.sha2("html", 256))
    long = F.octet_length("html") >= REVISIT_FROM
    kept = rows.where(long & F.col("id").isNotNull()).groupBy("same").agg(F.max("id").alias("kept"), F.count("*").alias("n")).where("n > 1").drop("n")
    rows = rows.join(kept, "same", "left").select("id", "url", "html", F.when(long & (F.col("id") != F.col("kept")), F.col("kept")).alias("refers_to"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, base = _store(folder)
        store.create_dir(base)
        out, records, path = None, 0, ""
        for batch in slices(batches):
            for page in batch.to_pylist():
                if out is None:
                    path, records = f"{base}/{uuid4().hex}.warc.gz", 0
                    out = store.open_output_stream(path, compression=None)
                out.write(record(page["id"], page["url"], page["html"].encode("utf-8", "replace"), page["refers_to"], date))
                records += 1
                if out.tell() >= archive_bytes:
                    out.close()
                    out = None
                    yield listed(path, records)
        if out is not None:
            out.close()
            yield listed(path, records)

    def listed(path: str, records: int) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([path]), pa.array([records])], ["path", "records"])

    return keep(rows.mapInArrow(write, "path string, records bigint"))


def read_archives(archives: DataFrame, folder: str, payloads: bool = True) -> DataFrame:
    """All records of the archives listed by ``path``, one task reading some archives in turn."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, _ = _store(folder)
        for batch in batches:
            for path in batch.column(0).to_pylist():
                with store.open_input_stream(path, compression=None) as file:
                    held, size = [], 0
                    for found in read(file):
                        if not payloads:
                            del found["payload"]
                        held.append(found)
                        size += 200 + len(found.get("payload") or b"")
                        if size >= 8 << 20:
                            yield pa.RecordBatch.from_pylist(held, names)
                            held, size = [], 0
                    if held:
                        yield pa.RecordBatch.from_pylist(held, names)

    names = pa.schema([("id", pa.string()), ("url", pa.string()), ("record_type", pa.string()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()),
                       ("refers_to", pa.string()), *([("payload", pa.binary())] if payloads else [])])
    schema = "id string, url string, record_type string, payload_bytes bigint, payload_digest string, refers_to string" + ", payload binary" * payloads
    # with its number stated, Spark does not merge the partitions, which look tiny to it
    tasks = min(max(1, archives.count()), MOST_TASKS)
    return archives.select("path").repartition(tasks, "path").mapInArrow(run, schema)


def archive_report(spark: SparkSession, root: str) -> DataFrame:
    """Archive all stored pages, read the archives back and list their records."""
    pages, folder = table(spark, root, "pages"), f"{shared_dir(spark)}/warc-{uuid4().hex}"
    kind = pages.schema["page_id"].dataType
    found = read_archives(write_archives(pages, folder), folder, payloads=False)
    return found.select(F.col("id").cast(kind).alias("page_id"), "payload_bytes", "payload_digest", "record_type", F.col("refers_to").cast(kind).alias("refers_to"))
