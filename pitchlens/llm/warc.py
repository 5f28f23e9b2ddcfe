"""Web archives (WARC files) written and read as tables of record chunks.

A payload travels as rows of record id and chunk number, each chunk with the SHA-1 digest
and length of the payload up to its end. Writers append chunks to a record as they come
and readers cut a record into chunks as they read, so a record is never held in memory as
a whole, however large.

Of records with equal payloads the first is archived in full (``response``) and the others
refer to it (``revisit``). Payloads below a chosen size are always archived in full.

Every task writes an archive of its own under a temporary name and renames it when it is
complete. Only names that reach the table of written archives are read, so a task that is
lost and repeated leaves no half-written or doubled records.

Edge cases: a null payload is archived as an empty one. Records equal in id and payload are
all responses. A null id is written as an empty one and read back as null.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import uuid
from collections.abc import Iterator
from typing import BinaryIO

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitchlens.session import new_output_path, publish

CHUNK_BYTES = 1 << 20
HTTP_TYPE = "application/http; msgtype=response"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
CHUNKS = pa.schema([
    ("record_id", pa.int64()), ("record_type", pa.string()), ("refers_to", pa.int64()), ("url", pa.string()),
    ("chunk_no", pa.int64()), ("last", pa.bool_()), ("data", pa.binary()),
    ("bytes_so_far", pa.int64()), ("digest_so_far", pa.string()), ("payload_bytes", pa.int64()),
    ("payload_digest", pa.string())])
CHUNKS_DDL = ("record_id long, record_type string, refers_to long, url string, chunk_no long, last boolean, "
              "data binary, bytes_so_far long, digest_so_far string, payload_bytes long, payload_digest string")


def base32_sha1(digest: "hashlib._Hash") -> str:
    return base64.b32encode(digest.digest()).decode()


def record_urn(record_id: int | None) -> str:
    return f"<urn:record:{'' if record_id is None else record_id}>"


def urn_id(urn: str) -> int | None:
    number = urn.strip("<>").rpartition(":")[2]
    return int(number) if number else None


def record_types(pages: DataFrame, record_id: str, payload: Column, least_bytes: int) -> DataFrame:
    """Add ``_payload`` and ``_first``: the id of the first record with the payload, if it isn't this one.

    Only payloads that occur twice or more are joined back, so pages aren't sorted or grouped.
    """
    rows = pages.withColumn("_payload", payload).withColumn("_sha", F.sha1("_payload"))
    repeated = publish(
        rows.where(F.length("_payload") >= least_bytes).groupBy("_sha")
        .agg(F.count(F.lit(1)).alias("n"), F.min(record_id).alias("_first")).where("n > 1").drop("n"),
        pages.sparkSession, "repeated-payloads")
    return rows.join(repeated, "_sha", "left").withColumn(
        "_first", F.when(F.col("_first") < F.col(record_id), F.col("_first")))


def write_archives(pages: DataFrame, record_id: str = "page_id", url: str = "url", payload: str = "html",
                   least_bytes: int = 0, crawled: str = "2024-01-01T00:00:00Z",
                   chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """Write compressed archives to the shared work folder; returns their paths and record counts."""
    folder = new_output_path(pages.sparkSession, "archives")
    body = F.encode(F.coalesce(F.col(payload), F.lit("")), "UTF-8")
    rows = record_types(pages, record_id, body, least_bytes)
    size = F.length("_payload")
    last = F.greatest(F.ceil(size / chunk_bytes).cast("int") - 1, F.lit(0))
    chunks = rows.select(
        F.col(record_id).cast("long").alias("record_id"), F.col(url).alias("url"), "_first", "_sha",
        size.cast("long").alias("size"), "_payload",
        F.explode(F.sequence(F.lit(0), F.when(F.col("_first").isNull(), last).otherwise(0))).alias("chunk_no")
    ).select("record_id", "url", "_first", "_sha", "size", "chunk_no", F.when(F.col("_first").isNull(), F.substring(
        F.col("_payload"), F.col("chunk_no") * chunk_bytes + 1, F.lit(chunk_bytes))).alias("data"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        store.create_dir(root)
        name = f"{root}/{uuid.uuid4().hex}.warc.gz"
        count, out, record = 0, None, None
        for batch in batches:
            for row in batch.to_pylist():
                if out is None:
                    out = store.open_output_stream(f"{name}.part", compression=None)
                if row["chunk_no"] == 0:
                    if record:
                        record.write(b"\r\n\r\n")
                        record.close()
                    # Every record is a compressed member of its own, so readers can start at any.
                    record = gzip.GzipFile(fileobj=out, mode="wb", compresslevel=1, mtime=0)
                    record.write(record_head(row, crawled))
                    count += 1
                record.write(row["data"] or b"")
        if out is not None:
            record.write(b"\r\n\r\n")
            record.close()
            out.close()
            store.move(f"{name}.part", name)
            yield pa.RecordBatch.from_arrays([pa.array([name]), pa.array([count])], ["path", "records"])

    written = publish(chunks.mapInArrow(write, "path string, records long"), pages.sparkSession, "archive-list")
    return written.withColumn("folder", F.lit(folder))


def record_head(row: dict, crawled: str) -> bytes:
    """The record's header and the HTTP header that opens its block."""
    http = (f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
            f"Content-Length: {row['size']}\r\n\r\n").encode()
    revisit = row["_first"] is not None
    lines = ["WARC/1.1", f"WARC-Type: {'revisit' if revisit else 'response'}",
             f"WARC-Record-ID: {record_urn(row['record_id'])}", f"WARC-Date: {crawled}",
             f"WARC-Target-URI: {' '.join((row['url'] or '').split())}",
             f"WARC-Payload-Digest: sha1:{base64.b32encode(bytes.fromhex(row['_sha'])).decode()}",
             f"Content-Type: {HTTP_TYPE}",
             f"Content-Length: {len(http) + (0 if revisit else row['size'])}"]
    if revisit:
        lines += [f"WARC-Refers-To: {record_urn(row['_first'])}", f"WARC-Profile: {REVISIT_PROFILE}"]
    return ("\r\n".join(lines) + "\r\n\r\n").encode("utf-8", "replace") + http


def headers(stream: BinaryIO) -> dict[str, str]:
    found = {}
    while (line := stream.readline().rstrip(b"\r\n")):
        name, _, value = line.decode("utf-8", "replace").partition(":")
        found[name.lower()] = value.strip()
    return found


def read_chunks(stream: BinaryIO, chunk_bytes: int = CHUNK_BYTES) -> Iterator[dict]:
    """The records of an open archive, a chunk at a time."""
    while line := stream.readline():
        if not line.strip():
            continue
        head = headers(stream)
        http_from = int(head["content-length"])
        stream.readline()
        http_size = 0
        http = {}
        # The HTTP header is small; what follows it is the payload.
        status = len(b"HTTP/1.1 200 OK\r\n")
        http_size += status
        while (field := stream.readline()) not in (b"\r\n", b""):
            http_size += len(field)
            name, _, value = field.decode("utf-8", "replace").partition(":")
            http[name.lower()] = value.strip()
        left = http_from - http_size - len(b"\r\n")
        revisit = head["warc-type"] == "revisit"
        digest, done, number = hashlib.sha1(), 0, 0
        while True:
            data = stream.read(min(left, chunk_bytes))
            if left and not data:
                raise ValueError(f"archive ends inside record {head['warc-record-id']}")
            digest.update(data)
            left -= len(data)
            done += len(data)
            stated = head["warc-payload-digest"].removeprefix("sha1:")
            so_far = base32_sha1(digest)
            if not left and not revisit and so_far != stated:
                raise ValueError(f"payload of record {head['warc-record-id']} does not match its digest")
            yield {"record_id": urn_id(head["warc-record-id"]), "record_type": head["warc-type"],
                   "refers_to": urn_id(head["warc-refers-to"]) if revisit else None,
                   "url": head.get("warc-target-uri"), "chunk_no": number, "last": not left, "data": data,
                   "bytes_so_far": done, "digest_so_far": so_far,
                   "payload_bytes": int(http["content-length"]), "payload_digest": stated}
            number += 1
            if not left:
                break


def read_archives(archives: DataFrame, chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """The chunk table of the archives that ``write_archives`` lists."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                store, _ = fs.FileSystem.from_uri(row["folder"])
                with store.open_input_stream(row["path"], compression=None) as raw, gzip.GzipFile(fileobj=raw) as stream:
                    held, size = [], 0
                    for chunk in read_chunks(stream, chunk_bytes):
                        held.append(chunk)
                        size += len(chunk["data"])
                        if size >= 4 * chunk_bytes or len(held) >= 2000:
                            yield pa.RecordBatch.from_pylist(held, CHUNKS)
                            held, size = [], 0
                    yield pa.RecordBatch.from_pylist(held, CHUNKS)

    files = max(1, archives.count())
    return archives.repartition(files, "path").mapInArrow(read, CHUNKS_DDL)
