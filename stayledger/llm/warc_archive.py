"""Web pages to WARC archives and back, as a table of payload chunks."""

from __future__ import annotations

import base64
import datetime as dt
import gzip
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stayledger.llm.storage import stored
from stayledger.session import new_folder

CHUNK_BYTES = 1 << 20
REVISIT_FROM_BYTES = 0
_BATCH_BYTES = 8 << 20
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def sha1_base32(data: Column) -> Column:
    """The SHA-1 digest of a binary column in upper-case base 32, as WARC headers state it."""
    digest = F.sha1(data)
    fives = [F.lpad(F.conv(F.substring(digest, 1 + 5 * k, 5), 16, 32), 4, "0") for k in range(8)]
    return F.translate(F.concat(*fives), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def payload_chunks(records: DataFrame, chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """Split ``payload`` into rows of at most ``chunk_bytes``: chunk_no from 0, ``last`` on the final one."""
    count = F.greatest(F.ceil(F.col("payload_bytes") / chunk_bytes), F.lit(1)).cast("int")
    cut = records.withColumn("chunks", count).withColumn("chunk_no", F.explode(F.sequence(F.lit(0), F.col("chunks") - 1)))
    return cut.select(
        *[c for c in records.columns if c != "payload"],
        "chunk_no",
        (F.col("chunk_no") == F.col("chunks") - 1).alias("last"),
        F.expr(f"substring(payload, chunk_no * {chunk_bytes} + 1, {chunk_bytes})").alias("data"),
    )


def _record_head(row: dict, date: str) -> bytes:
    """The WARC and HTTP headers that stand before a record's payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {row['payload_bytes']}\r\n\r\n"
    revisit = row["refers_to"] is not None
    fields = {
        "WARC-Type": "revisit" if revisit else "response",
        "WARC-Record-ID": f"<urn:page:{row['page_id']}>",
        "WARC-Date": date,
        "WARC-Payload-Digest": f"sha1:{row['payload_digest']}",
        "Content-Type": "application/http;msgtype=response",
        "Content-Length": len(http) + (0 if revisit else row["payload_bytes"]),
    }
    if row["url"]:
        fields["WARC-Target-URI"] = re.sub(r"[\x00-\x20]", lambda m: f"%{ord(m[0]):02X}", row["url"])
    if revisit:
        fields |= {"WARC-Profile": _REVISIT_PROFILE, "WARC-Refers-To": f"<urn:page:{row['refers_to']}>"}
    return ("WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields.items()) + "\r\n" + http).encode()


def _archive_writer(folder: str):
    """A task function: chunk rows, each record's in order and together, to one compressed archive."""

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        date = dt.datetime.now(dt.timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
        system, root = FileSystem.from_uri(folder)
        path, out, records = f"{root}/{uuid.uuid4().hex}.warc.gz", None, 0
        for batch in batches:
            for k in range(batch.num_rows):
                row = batch.slice(k, 1).to_pylist()[0]
                if out is None:
                    system.create_dir(root, recursive=True)
                    out = system.open_output_stream(path, compression=None)
                if row["chunk_no"] == 0:
                    member = zlib.compressobj(6, zlib.DEFLATED, 31)
                    out.write(member.compress(_record_head(row, date)))
                if row["refers_to"] is None:
                    out.write(member.compress(row["data"]))
                if row["last"]:
                    out.write(member.compress(b"\r\n\r\n") + member.flush())
                    records += 1
        if out is not None:
            out.close()
            yield pa.RecordBatch.from_pydict({"archive": [path.rpartition("/")[2]], "records": [records]})

    return write


def write_archives(pages: DataFrame, folder: str, revisit_from: int = REVISIT_FROM_BYTES) -> DataFrame:
    """Write a record per row of ``pages`` (page_id, url, html) under ``folder``; returns (archive, records).

    Pages with equal payloads of at least ``revisit_from`` bytes are stored once, with the largest
    page_id; the others become revisit records that refer to it. A page's payload is the UTF-8 text
    of its html, empty for a null. Repeated rows give a record each; rows without page_id are left
    out, since a record must have an id. Other columns are ignored.

    Each task writes one archive under a name of its own and reports it when finished. Only
    reported archives count, so a task that was lost halfway leaves nothing that is read later.
    """
    payload = F.coalesce(F.col("html"), F.lit("")).cast("binary")
    rows = pages.where("page_id is not null").select(
        F.col("page_id").cast("bigint").alias("page_id"), "url", payload.alias("payload")
    ).withColumns({"payload_bytes": F.length("payload").cast("bigint"), "payload_digest": sha1_base32(F.col("payload"))})
    digests = rows.where(F.col("payload_bytes") >= revisit_from).select("page_id", "payload_digest").distinct()
    newest = digests.groupBy("payload_digest").agg(F.max("page_id").alias("newest"), F.count(F.lit(1)).alias("n")).where("n > 1")
    revisits = digests.join(newest, "payload_digest").where("page_id <> newest").select(
        "page_id", "payload_digest", F.col("newest").alias("refers_to")
    )
    records = rows.join(revisits, ["page_id", "payload_digest"], "left")
    records = records.withColumn("payload", F.when(F.col("refers_to").isNull(), F.col("payload")).otherwise(F.lit(b"")))
    return stored(payload_chunks(records).mapInArrow(_archive_writer(folder), "archive string, records bigint"), "archive-list")


def _archive_reader(folder: str, chunk_bytes: int):
    """A task function: archive names to chunk rows, holding one chunk of a record at a time."""
    names = ["page_id", "record_type", "refers_to", "chunk_no", "data", "last", "payload_bytes", "payload_digest"]
    kinds = [pa.int64(), pa.string(), pa.int64(), pa.int32(), pa.binary(), pa.bool_(), pa.int64(), pa.string()]

    def fields(stream: gzip.GzipFile) -> dict[str, str]:
        found = {}
        while (line := stream.readline().rstrip(b"\r\n")):
            name, _, value = line.decode("utf-8").partition(":")
            found[name.lower()] = value.strip()
        return found

    def rows(stream: gzip.GzipFile) -> Iterator[tuple]:
        while (version := stream.readline()):
            if not version.startswith(b"WARC/"):
                raise ValueError(f"not a record: {version[:40]!r}")
            head = fields(stream)
            start = stream.tell()
            stream.readline()
            http = fields(stream)
            left = int(head["content-length"]) - (stream.tell() - start)
            page = int(head["warc-record-id"].strip("<>").rpartition(":")[2])
            stated = head["warc-payload-digest"].partition(":")[2]
            if head["warc-type"] == "revisit":
                target = int(head["warc-refers-to"].strip("<>").rpartition(":")[2])
                yield page, "revisit", target, 0, b"", True, int(http["content-length"]), stated
            else:
                digest, done, number = hashlib.sha1(), 0, 0
                while True:
                    data = stream.read(min(left, chunk_bytes))
                    digest.update(data)
                    done, left = done + len(data), left - len(data)
                    so_far = base64.b32encode(digest.digest()).decode()
                    if left and not data:
                        raise ValueError(f"record {page} ends early")
                    if not left and so_far != stated:
                        raise ValueError(f"record {page} doesn't match its digest")
                    yield page, "response", None, number, data, not left, done, so_far
                    number += 1
                    if not left:
                        break
            stream.read(4)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, root = FileSystem.from_uri(folder)
        for batch in batches:
            for archive in batch.column("archive").to_pylist():
                with system.open_input_stream(f"{root}/{archive}", compression=None) as raw, gzip.GzipFile(fileobj=raw) as stream:
                    held, size = [], 0
                    for row in rows(stream):
                        held.append(row)
                        size += len(row[4]) + 100
                        if size >= _BATCH_BYTES:
                            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*held), kinds)], names=names)
                            held, size = [], 0
                    if held:
                        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*held), kinds)], names=names)

    return read


def read_chunks(archives: DataFrame, folder: str, chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """The records of ``archives`` as rows of (page_id, chunk_no) with at most ``chunk_bytes`` of payload.

    payload_bytes and payload_digest cover the payload up to and including the chunk, so the row
    marked ``last`` states them for the whole payload, and no reader ever holds a whole record. A
    revisit is one row without data that states its original's size and digest. A record whose
    payload doesn't match its stated digest stops the job.
    """
    spread = archives.select("archive").repartition(max(1, archives.count()))
    return spread.mapInArrow(
        _archive_reader(folder, chunk_bytes),
        "page_id bigint, record_type string, refers_to bigint, chunk_no int, data binary, last boolean, "
        "payload_bytes bigint, payload_digest string",
    )


def archived_pages(spark, folder: str) -> DataFrame:
    """Archive every page of ``folder`` and report each record as read back from the archives."""
    target = new_folder(spark, "archives")
    archives = write_archives(spark.read.parquet(f"{folder}/pages.parquet"), target)
    return read_chunks(archives, target).where("last").select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )
