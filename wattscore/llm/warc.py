"""Web pages as WARC archives, written and read a chunk at a time.

Payloads travel as a table of chunks: the record's page, the number of the
chunk and its text.  The writer appends each chunk to the open record, and the
reader gives chunks back with the digest and length so far, so neither holds
a whole record.  Pages with equal payloads share one response record; the
others are revisit records that refer to it.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import re
import uuid
import zlib
from collections import namedtuple
from collections.abc import Iterator
from datetime import datetime, timezone
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattscore.session import stored

#: Characters in a chunk on its way to an archive, and bytes in one that is read.
CHUNK = 1 << 16
#: An archive file is closed when it has grown to this many bytes.
FILE_BYTES = 1 << 30
HTTP = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
MANIFEST = "file string, records long"
CHUNKS = "page_id long, url string, record_type string, refers_to long, chunk long, payload_bytes long, payload_digest string, last boolean, data binary"


def write_archives(pages: DataFrame, folder: str, least_bytes: int = 1000, file_bytes: int = FILE_BYTES) -> DataFrame:
    """Write a record for every row of ``pages`` and return the list of archive files.

    Takes ``page_id``, ``url`` and ``html``; the payload is ``html`` in UTF-8,
    null as empty.  Of the pages with equal payloads of ``least_bytes`` or
    more, the one with the largest id is a response and the others revisit
    it; rows that repeat that id are responses too.  ``folder`` must be
    storage that all executors reach.  A task that is run again writes new
    files; only files of finished tasks are in the list.
    """
    named = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("html")).select(
        "*", F.sha1("html").alias("digest"), F.octet_length("html").alias("bytes"))
    origins = (named.where(F.col("bytes") >= least_bytes).groupBy("digest")
               .agg(F.max("page_id").alias("origin"), F.count("*").alias("n")).where("n > 1").select("digest", "origin"))
    revisit = F.col("origin").isNotNull() & ~F.col("page_id").eqNullSafe(F.col("origin"))
    records = named.join(origins, "digest", "left").select(
        "page_id", "url", "digest", "bytes", F.when(revisit, F.col("origin")).alias("refers_to"), F.when(revisit, "").otherwise(F.col("html")).alias("html"))
    last = F.greatest(F.ceil(F.octet_length("html") / CHUNK) - 1, F.lit(0)).cast("int")
    chunks = records.select("*", F.explode(F.sequence(F.lit(0), last)).alias("chunk")).select(
        "page_id", "url", "digest", "bytes", "refers_to", "chunk", F.substring(F.col("html").cast("binary"), F.col("chunk") * CHUNK + 1, F.lit(CHUNK)).alias("data"))
    return stored(chunks.mapInArrow(lambda batches: _write(batches, folder, file_bytes), MANIFEST), "archives")


def read_archives(files: DataFrame, payloads: bool = True) -> DataFrame:
    """The records of the archives as chunks, each file read by one task.

    ``payload_bytes`` and ``payload_digest`` (SHA-1 in hex) cover the payload
    up to and with the chunk; the chunk marked ``last`` has those of the whole
    payload.  A revisit has one chunk without data and the figures of the
    payload it stands for.  Without ``payloads`` only last chunks come back,
    without data.
    """
    spread = files.select("file").repartition(max(1, files.count()), "file")
    return spread.mapInArrow(lambda batches: _read(batches, payloads), CHUNKS)


def _write(batches: Iterator[pa.RecordBatch], folder: str, file_bytes: int) -> Iterator[pa.RecordBatch]:
    store, root = fs.FileSystem.from_uri(folder)
    now = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    out, name, records, packer = None, "", 0, None
    for batch in batches:
        kind = namedtuple("Chunk", batch.schema.names)
        for row in (kind(*(value.as_py() for value in values)) for values in zip(*batch.columns)):
            if row.chunk == 0:
                if packer:
                    out.write(packer.compress(b"\r\n\r\n") + packer.flush())
                if out and out.tell() >= file_bytes:
                    out.close()
                    yield _table([(name, records)], MANIFEST)
                    out = None
                if not out:
                    store.create_dir(root, recursive=True)
                    name, records = f"{uuid.uuid4().hex}.warc.gz", 0
                    out = store.open_output_stream(f"{root}/{name}", compression=None)
                    name = f"{folder}/{name}"
                records += 1
                packer = zlib.compressobj(1, zlib.DEFLATED, 31)
                out.write(packer.compress(_header(row, now)))
            out.write(packer.compress(row.data))
    if out:
        out.write(packer.compress(b"\r\n\r\n") + packer.flush())
        out.close()
        yield _table([(name, records)], MANIFEST)


def _header(row, now: str) -> bytes:
    page = lambda number: f"<urn:page:{'' if number is None else int(number)}>"
    revisit = row.refers_to is not None
    fields = {
        "WARC-Type": "revisit" if revisit else "response", "WARC-Record-ID": page(row.page_id), "WARC-Date": now,
        "WARC-Target-URI": None if row.url is None else re.sub(r"[\x00-\x20%\x7f-\x9f]", lambda m: quote(m[0]), row.url),
        "WARC-Payload-Digest": "sha1:" + base64.b32encode(bytes.fromhex(row.digest)).decode(),
        "WARC-Refers-To": page(row.refers_to) if revisit else None,
        "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest" if revisit else None,
        "Payload-Length": row.bytes, "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(HTTP) + (0 if revisit else int(row.bytes))}
    return ("WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields.items() if v is not None) + "\r\n").encode() + HTTP


def _read(batches: Iterator[pa.RecordBatch], payloads: bool) -> Iterator[pa.RecordBatch]:
    for name in (name for batch in batches for name in batch["file"].to_pylist()):
        store, path = fs.FileSystem.from_uri(name)
        rows, held = [], 0
        with store.open_input_stream(path, compression=None) as raw, gzip.GzipFile(fileobj=raw) as archive:
            for row in _records(archive, payloads):
                rows.append(row)
                held += len(row[-1] or b"") + 200
                if held > 8 << 20:
                    yield _table(rows, CHUNKS)
                    rows, held = [], 0
        yield _table(rows, CHUNKS)


def _table(rows: list[tuple], columns: str) -> pa.RecordBatch:
    """The rows with the types that ``columns`` names, so that long ids stay exact next to nulls."""
    types = {"long": pa.int64(), "string": pa.string(), "boolean": pa.bool_(), "binary": pa.binary()}
    schema = pa.schema([(name, types[kind]) for name, kind in (part.split(" ") for part in columns.split(", "))])
    return pa.RecordBatch.from_arrays([pa.array([row[k] for row in rows], field.type) for k, field in enumerate(schema)], schema=schema)


def _records(archive: gzip.GzipFile, payloads: bool) -> Iterator[tuple]:
    """Rows of ``CHUNKS`` from one archive, holding one chunk at a time."""
    number = lambda value: int(value[10:-1]) if value and len(value) > 11 else None
    while line := archive.readline():
        if line != b"WARC/1.1\r\n":
            raise ValueError(f"a record was expected, not {line[:80]!r}")
        fields = {}
        while (line := archive.readline()) != b"\r\n":
            key, _, value = line.decode().rstrip("\r\n").partition(": ")
            fields[key] = value
        left = int(fields["Content-Length"])
        while (line := archive.readline()) != b"\r\n":
            left -= len(line)
        left -= len(line)
        url = fields.get("WARC-Target-URI")
        url = None if url is None else re.sub(r"(%[0-9A-F]{2})+", lambda m: bytes.fromhex(m[0].replace("%", "")).decode(), url)
        head = number(fields["WARC-Record-ID"]), url, fields["WARC-Type"], number(fields.get("WARC-Refers-To"))
        told = base64.b32decode(fields["WARC-Payload-Digest"][5:]).hex()
        if head[2] == "revisit":
            yield *head, 0, int(fields["Payload-Length"]), told, True, None
        else:
            digest, done, chunk = hashlib.sha1(), 0, 0
            while True:
                data = archive.read(min(CHUNK, left))
                if left and not data:
                    raise EOFError(f"record {fields['WARC-Record-ID']} ends early")
                digest.update(data)
                done, left = done + len(data), left - len(data)
                if payloads or not left:
                    yield *head, chunk, done, digest.hexdigest(), not left, data if payloads else None
                if not left:
                    break
                chunk += 1
            if digest.hexdigest() != told:
                raise ValueError(f"the payload of {fields['WARC-Record-ID']} does not match its digest")
        if archive.read(4) != b"\r\n\r\n":
            raise ValueError(f"record {fields['WARC-Record-ID']} has no end mark")
