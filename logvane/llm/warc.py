"""WARC archives written from and read back as tables of record chunks.

A payload travels as rows of record and chunk number, at most one chunk of it
in memory at a time.  The writer streams the chunks of a record into its
archive; the reader streams archives back into chunk rows, each with the
payload's length and SHA-1 up to there, so the last row of a record has those
of the whole payload.  Equal payloads are stored once: later ones become
revisit records that refer to the first.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import re
import uuid
from collections.abc import Iterator
from datetime import datetime, timezone
from urllib.parse import quote, unquote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logvane.llm.tables import stored
from logvane.session import work_path

CHUNK = 1 << 20  # bytes of a payload that one row carries
IDENTICAL = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_RECORD_ID = re.compile(r"<urn:record:(.*)>")
_UNSAFE = re.compile(r"[^\x21-\x7e]")
_ROWS = pa.schema([("record_id", pa.string()), ("record_type", pa.string()), ("refers_to", pa.string()),
                   ("url", pa.string()), ("chunk", pa.int32()), ("last", pa.bool_()), ("data", pa.binary()),
                   ("payload_bytes", pa.int64()), ("payload_digest", pa.string())])


def sha1_base32(digest: bytes) -> str:
    """Bare upper-case base32 text of a SHA-1 digest."""
    return base64.b32encode(digest).decode("ascii")


def _safe(text: str) -> str:
    return _UNSAFE.sub(lambda m: "".join(f"%{b:02X}" for b in m[0].encode("utf-8")), text)


def _head(record: dict, date: str) -> bytes:
    http = (f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {record['size']}\r\n\r\n")
    revisit = record["refers_to"] is not None
    fields = [("WARC-Type", "revisit" if revisit else "response"), ("WARC-Record-ID", f"<urn:record:{quote(record['id'], safe='')}>"),
              ("WARC-Date", date), ("WARC-Payload-Digest", f"sha1:{sha1_base32(bytes.fromhex(record['digest']))}"),
              ("Content-Type", "application/http; msgtype=response")]
    if record["url"]:
        fields.append(("WARC-Target-URI", _safe(record["url"])))
    if revisit:
        fields += [("WARC-Refers-To", f"<urn:record:{quote(record['refers_to'], safe='')}>"), ("WARC-Profile", IDENTICAL)]
    fields.append(("Content-Length", len(http) + (0 if revisit else record["size"])))
    return ("WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields) + "\r\n" + http).encode("ascii")


def write_archives(records: DataFrame, folder: str, chunk: int = CHUNK, date: str | None = None) -> DataFrame:
    """Write ``records`` as compressed WARC files below ``folder`` and return the stored list of files.

    ``records`` has ``id`` (text), ``url``, ``payload`` (binary), ``size``,
    ``digest`` (hex SHA-1) and ``refers_to`` (null for responses).  Each task
    writes one file of its own name; only files of tasks that ended well are
    listed, so what a lost executor left behind is never read.
    """
    date = date or datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    pieces = F.when(F.col("refers_to").isNull(), F.greatest(F.ceil(F.col("size") / chunk), F.lit(1))).otherwise(1)
    rows = (records.withColumn("chunk", F.explode(F.sequence(F.lit(0), pieces.cast("int") - 1)))
            .select("id", "url", "size", "digest", "refers_to", "chunk",
                    F.when(F.col("refers_to").isNull(), F.expr(f"substring(payload, chunk * {chunk} + 1, {chunk})"))
                    .alias("data")))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        store.create_dir(root, recursive=True)
        name, out, member, count = f"{root}/{uuid.uuid4().hex}.warc.gz", None, None, 0
        for batch in batches:
            columns = {n: batch.column(n) for n in batch.schema.names}
            for i in range(batch.num_rows):
                if columns["chunk"][i].as_py() == 0:
                    if member:
                        member.write(b"\r\n\r\n")
                        member.close()
                    out = out or store.open_output_stream(name)
                    member = gzip.GzipFile(fileobj=out, mode="wb", compresslevel=3, mtime=0)
                    member.write(_head({n: c[i].as_py() for n, c in columns.items() if n != "data"}, date))
                    count += 1
                member.write(columns["data"][i].as_py() or b"")
        if out:
            member.write(b"\r\n\r\n")
            member.close()
            out.close()
            yield pa.RecordBatch.from_pydict({"file": [name], "records": [count]})

    return stored(rows.mapInArrow(write, "file string, records long"), "warc_files")


def _fields(lines: gzip.GzipFile) -> dict[str, str]:
    found = {}
    while (line := lines.readline().strip()):
        name, _, value = line.decode("utf-8", "replace").partition(":")
        found[name.strip().lower()] = value.strip()
    return found


def read_records(stream, payload: bool = True, chunk: int = CHUNK) -> Iterator[tuple]:
    """Chunk rows of one compressed archive, in order.

    Without ``payload`` the bytes are read and digested but left out, and only
    the last row of each record is returned.
    """
    named = lambda text: (m := _RECORD_ID.fullmatch(text or "")) and unquote(m[1])
    with gzip.GzipFile(fileobj=stream) as lines:
        while (version := lines.readline()):
            if not version.strip():
                continue
            head = _fields(lines)
            start = lines.tell()
            lines.readline()  # the HTTP status
            http = _fields(lines)
            left = int(head["content-length"]) - (lines.tell() - start)
            about = (named(head["warc-record-id"]), head["warc-type"], named(head.get("warc-refers-to")),
                     head.get("warc-target-uri"))
            if head["warc-type"] == "revisit":
                yield (*about, 0, True, None, int(http["content-length"]),
                       head["warc-payload-digest"].removeprefix("sha1:"))
                continue
            number, size, digest = 0, 0, hashlib.sha1()
            while True:
                data = lines.read(min(chunk, left))
                if left and not data:
                    raise EOFError(f"record {about[0]} is cut short")
                left, size = left - len(data), size + len(data)
                digest.update(data)
                if payload or not left:
                    yield (*about, number, not left, data if payload else None, size, sha1_base32(digest.digest()))
                number += 1
                if not left:
                    break


def read_archives(files: DataFrame, folder: str, payload: bool = True, chunk: int = CHUNK) -> DataFrame:
    """Chunk rows of the archives in the ``file`` column: record, chunk number, data, running length and digest."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, _ = fs.FileSystem.from_uri(folder)
        for batch in batches:
            for name in batch.column("file").to_pylist():
                rows, held = [], 0
                with store.open_input_stream(name) as stream:
                    for row in read_records(stream, payload, chunk):
                        rows.append(row)
                        held += len(row[6] or b"") + 200
                        if held > 8 * chunk:
                            yield _batch(rows)
                            rows, held = [], 0
                if rows:
                    yield _batch(rows)

    tasks = max(1, files.sparkSession.sparkContext.defaultParallelism)
    return files.select("file").repartition(max(tasks, files.count() // 8)).mapInArrow(
        read, "record_id string, record_type string, refers_to string, url string, chunk int, last boolean, "
              "data binary, payload_bytes long, payload_digest string")


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), _ROWS)], schema=_ROWS)


def archive_pages(pages: DataFrame, id_column: str = "page_id", url_column: str = "url", html_column: str = "html",
                  min_bytes: int = 0, folder: str | None = None) -> tuple[DataFrame, str]:
    """Write one record per row of ``pages``; returns the list of files and the folder they are in.

    Of equal payloads of at least ``min_bytes``, the one with the smallest id
    is stored and the others revisit it.  Null html counts as empty.  Rows
    that repeat the smallest id are stored again, as are rows of a group
    without any id.
    """
    folder = folder or work_path(pages.sparkSession, "warc")
    if "://" not in folder:
        folder = re.sub(r"^(file:)?/+", "file:///", folder)
    payload = F.coalesce(F.col(html_column).cast("binary"), F.lit(b""))
    rows = pages.select(F.col(id_column).alias("page"), F.col(url_column).alias("url"), payload.alias("payload"),
                        F.sha1(payload).alias("digest"), F.octet_length(payload).cast("long").alias("size"))
    repeated = stored(rows.where(F.col("size") >= min_bytes).groupBy("digest")
                      .agg(F.count("*").alias("n"), F.min("page").alias("first")).where("n > 1")
                      .select("digest", "first"), "repeated_payloads")
    revisit = (F.col("size") >= min_bytes) & (F.col("first") != F.col("page"))
    refers = F.when(revisit | (F.col("page").isNull() & F.col("first").isNotNull()), F.col("first").cast("string"))
    records = rows.join(repeated, "digest", "left").select(
        F.coalesce(F.col("page").cast("string"), F.lit("")).alias("id"), "url", "payload", "size", "digest",
        refers.alias("refers_to"))
    return write_archives(records, folder), folder
