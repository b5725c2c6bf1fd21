"""Web pages as WARC archives, and back.

Pages are sorted by key into shards that do not depend on how Spark reads the table.
A shard's records go to gzip files that roll at a compressed size; every record is a
gzip member of its own.  Headers and digests are made anew from the payload.  Of pages
with equal payloads the one with the smallest key is stored in full, and the others
are ``revisit`` records that name it.

Results for odd input: a null page has an empty payload; a null key counts as the
smallest; of repeated rows the first is stored and the rest revisit it; control
characters and blanks in a url are percent-encoded, and a page without a url gets a
``urn:page:`` name; an empty table gives no files and no records.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import posixpath
import re
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staylens.llm.shards import commit, filesystem, in_shards, one_task_each, temporary_name

SHARD_BYTES = 32 << 20
ROLL_BYTES = 1 << 30
NULL_KEY = -(2**63)
REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def base32_sha1(data: bytes) -> str:
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def _record_id(key: int, digest: str) -> str:
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{key}/{digest}')}>"


def record(key: int, url: str | None, payload: bytes, digest: str, first: int | None, date: str) -> bytes:
    """One record as a gzip member; ``first`` is the key of the page that holds the payload, if another one does."""
    head = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = head if first is not None else head + payload
    target = re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", url or f"urn:page:{key}")
    fields = [
        "WARC/1.1",
        f"WARC-Type: {'response' if first is None else 'revisit'}",
        f"WARC-Record-ID: {_record_id(key, digest)}",
        f"WARC-Date: {date}",
        f"WARC-Target-URI: {target}",
        "Content-Type: application/http;msgtype=response",
        f"WARC-Payload-Digest: sha1:{digest}",
        f"WARC-Block-Digest: sha1:{base32_sha1(block)}",
        f"X-Page-ID: {key}",
    ]
    if first is not None:
        fields += [f"WARC-Profile: {REVISIT}", f"WARC-Refers-To: {_record_id(first, digest)}", f"X-Refers-To-Page-ID: {first}"]
    fields.append(f"Content-Length: {len(block)}")
    packer = zlib.compressobj(6, zlib.DEFLATED, 31)  # 31: a gzip member, without a time of writing
    return packer.compress("\r\n".join(fields).encode("utf-8", "replace") + b"\r\n\r\n" + block + b"\r\n\r\n") + packer.flush()


def write_archives(
    pages: DataFrame,
    folder: str,
    key: str = "page_id",
    url: str = "url",
    html: str = "html",
    min_bytes: int = 0,
    shard_bytes: int = SHARD_BYTES,
    roll_bytes: int = ROLL_BYTES,
    date: str = "2000-01-01T00:00:00Z",
) -> list[dict]:
    """Write all pages to ``folder`` and return the manifest's entries.

    Payloads below ``min_bytes`` are always stored in full.  ``date`` is the time of
    capture written to every record.
    """
    rows = pages.select(
        F.coalesce(F.col(f"`{key}`").cast("long"), F.lit(NULL_KEY)).alias("key"),
        F.col(f"`{url}`").cast("string").alias("url"),
        F.coalesce(F.col(f"`{html}`").cast("string"), F.lit("")).cast("binary").alias("payload"),
    )
    digests = rows.where(F.octet_length("payload") >= min_bytes).select("key", F.sha1("payload").alias("digest"))
    shared = digests.groupBy("digest").agg(F.min("key").alias("first"), F.max("key").alias("last"))
    shared = shared.where(F.col("first") < F.col("last")).drop("last")
    # a page that revisits another gets a note that sorts before it: the payloads are moved once
    notes = digests.join(shared, "digest").where(F.col("key") > F.col("first")).select("key", "digest", "first").distinct()
    both = rows.select("key", "url", "payload", F.lit(None).cast("string").alias("digest"), F.lit(None).cast("long").alias("first"))
    both = notes.select("key", F.lit(None).cast("string").alias("url"), F.lit(None).cast("binary").alias("payload"), "digest", "first").unionByName(both)
    ordered, _ = in_shards(both, "key", F.octet_length("payload"), shard_bytes, "payload", "url")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, _ = filesystem(folder)
        out, path, size, count, number, shard = None, "", 0, 0, 0, 0
        at, firsts = None, {}

        def done() -> pa.RecordBatch:
            out.close()
            name = f"pages-{shard:05d}-{number:04d}.warc.gz"
            return pa.RecordBatch.from_pylist([{"name": name, "temporary_name": path, "records": count, "bytes": size}])

        for batch in batches:
            for page, link, payload, digest, first, shard in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if page != at:
                    at, firsts = page, {}
                if payload is None:
                    firsts[digest] = first
                    continue
                if out is not None and size >= roll_bytes:
                    yield done()
                    out, number = None, number + 1
                if out is None:
                    path, size, count = temporary_name(folder, f"pages-{shard:05d}-{number:04d}"), 0, 0
                    out = fs.open_output_stream(path)
                sha = hashlib.sha1(payload)
                member = record(page, link, payload, base64.b32encode(sha.digest()).decode(), firsts.get(sha.hexdigest()), date)
                if len(payload) >= min_bytes:
                    firsts.setdefault(sha.hexdigest(), page)
                out.write(member)
                size, count = size + len(member), count + 1
        if out is not None:
            yield done()

    columns = ("key", "url", "payload", "digest", "first", "shard")
    written = ordered.select(*columns).mapInArrow(write, "name string, temporary_name string, records long, bytes long")
    return commit(folder, [r.asDict() for r in sorted(written.collect())])


def records(stream: io.BufferedIOBase) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers (names in lower case) and block of each record of an archive."""
    while line := stream.readline():
        if not line.strip():
            continue
        fields = {}
        while (line := stream.readline()).strip():
            name, _, value = line.decode("utf-8", "replace").partition(":")
            fields[name.strip().lower()] = value.strip()
        yield fields, stream.read(int(fields["content-length"]))


def read_archives(spark: SparkSession, folder: str, files: list[dict], key: str = "page_id") -> DataFrame:
    """Per record: payload size and digest, record type and the page it refers to.

    A stored payload that does not have its header's digest is an error.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, path = filesystem(folder)
        number = lambda value: None if value is None or int(value) == NULL_KEY else int(value)
        for name in (n for batch in batches for n in batch.column("name").to_pylist()):
            rows = []
            with fs.open_input_stream(posixpath.join(path, name), compression=None) as raw:
                for fields, block in records(io.BufferedReader(gzip.GzipFile(fileobj=raw), 1 << 20)):
                    head, _, payload = block.partition(b"\r\n\r\n")
                    digest = fields["warc-payload-digest"].removeprefix("sha1:")
                    if fields["warc-type"] == "response" and base32_sha1(payload) != digest:
                        raise ValueError(f"{name}: the payload of {fields['warc-record-id']} is damaged")
                    rows.append(
                        {
                            key: number(fields["x-page-id"]),
                            "payload_bytes": int(re.search(rb"(?i)content-length: (\d+)", head)[1]),
                            "payload_digest": digest,
                            "record_type": fields["warc-type"],
                            "refers_to": number(fields.get("x-refers-to-page-id")),
                        }
                    )
                    if len(rows) == 10_000:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows = []
            yield pa.RecordBatch.from_pylist(rows, schema)

    kinds = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int64()]
    names = [key, "payload_bytes", "payload_digest", "record_type", "refers_to"]
    schema = pa.schema(list(zip(names, kinds, strict=True)))
    return one_task_each(spark, files, "name string, records long, bytes long").mapInArrow(
        read, f"`{key}` long, payload_bytes long, payload_digest string, record_type string, refers_to long"
    )
