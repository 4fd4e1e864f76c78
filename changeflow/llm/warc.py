"""Web pages as WARC archives: writing them, and reading them back record by record.

Every record is a gzip member of its own. The reader decompresses step by step, frames blocks
by Content-Length and checks the digests, so memory is bounded by the largest record.
Payloads stored once are referred to by revisit records.
"""

from __future__ import annotations

import base64
import hashlib
import uuid
import zlib
from collections.abc import Iterable, Iterator
from datetime import datetime, timezone
from typing import BinaryIO

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changeflow.session import ensure_context_checkpoint, run_folder

PAGE_URN = "urn:page:"
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORD = ("page_id bigint, payload_bytes bigint, payload_digest string, record_type string, refers_to bigint, "
          "url string, payload binary")


def _digest(data: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def _header(text: str) -> str:
    """A header value on one line: control characters are percent-encoded."""
    return "".join(f"%{ord(c):02X}" if ord(c) < 33 or ord(c) == 127 else c for c in text)


def record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """One record as a gzip member; a revisit keeps the HTTP headers but not the payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    fields = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{page_id} {url} {refers_to}').urn}>",
        "WARC-Date": date,
        "WARC-Target-URI": _header(url) if url else None,
        "WARC-Concurrent-To": f"<{PAGE_URN}{page_id}>" if page_id is not None else None,
        "WARC-Refers-To": f"<{PAGE_URN}{refers_to}>" if refers_to is not None else None,
        "WARC-Profile": PROFILE if refers_to is not None else None,
        "WARC-Payload-Digest": _digest(payload),
        "WARC-Block-Digest": _digest(block),
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": str(len(block)),
    }
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields.items() if v is not None) + "\r\n"
    packer = zlib.compressobj(6, zlib.DEFLATED, 31)
    return packer.compress(head.encode() + block + b"\r\n\r\n") + packer.flush()


def members(stream: BinaryIO, step: int = 1 << 18) -> Iterator[bytes]:
    """The decompressed gzip members of a stream, one at a time."""
    left = stream.read(step)
    while left:
        reader, parts = zlib.decompressobj(31), []
        while not reader.eof:
            if not left and not (left := stream.read(step)):
                raise ValueError("the archive ends within a record")
            parts.append(reader.decompress(left))
            left = reader.unused_data
        yield b"".join(parts)
        left = left or stream.read(step)


def _fields(head: bytes) -> dict[str, str]:
    return {k.lower(): v.strip() for k, _, v in (x.partition(":") for x in head.decode().split("\r\n")[1:])}


def _page(value: str | None) -> int | None:
    return int(value.strip("<>").removeprefix(PAGE_URN)) if value else None


def parse(member: bytes) -> tuple:
    """The fields of RECORD; raises ValueError if framing or a digest is wrong."""
    head, _, rest = member.partition(b"\r\n\r\n")
    fields = _fields(head)
    size = int(fields["content-length"])
    block = rest[:size]
    if not head.startswith(b"WARC/1.") or rest[size:] != b"\r\n\r\n":
        raise ValueError("a record's length differs from its Content-Length")
    if _digest(block) != fields["warc-block-digest"]:
        raise ValueError("a record's block differs from its digest")
    http, _, payload = block.partition(b"\r\n\r\n")
    response = fields["warc-type"] == "response"
    if response and _digest(payload) != fields["warc-payload-digest"]:
        raise ValueError("a record's payload differs from its digest")
    return (_page(fields.get("warc-concurrent-to")), int(_fields(http)["content-length"]),
            base64.b32decode(fields["warc-payload-digest"].removeprefix("sha1:")).hex(), fields["warc-type"],
            _page(fields.get("warc-refers-to")), fields.get("warc-target-uri"), payload if response else None)


def write_archives(pages: DataFrame, folder: str, smallest: int = 1000) -> DataFrame:
    """Write ``page_id``, ``url`` and ``html`` to WARC files in ``folder``; returns their paths.

    ``folder`` is a new folder that all executors reach. Pages with equal payloads of at least
    ``smallest`` bytes are stored once, under their largest ``page_id``; the others refer to it.
    A repeated row of that id is stored again, and so are payloads whose ids are all null. A null
    ``html`` is an empty payload; other columns are ignored.
    """
    ensure_context_checkpoint(pages.sparkSession)
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    html = F.coalesce(F.col("html").cast("string"), F.lit(""))
    rows = pages.select(F.col("page_id").cast("bigint"), F.col("url").cast("string"), html.alias("html"),
                        F.when(F.octet_length(html) >= smallest, F.sha1(html.cast("binary")))
                        .otherwise(F.xxhash64("page_id", "url", html).cast("string")).alias("digest"))
    stored = (rows.where(F.octet_length("html") >= smallest).groupBy("digest")
              .agg(F.max("page_id").alias("stored"), F.count("*").alias("n")).where("n > 1").drop("n"))

    def write(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        task = TaskContext.get()
        # Each attempt has its own file, and only files of finished tasks are in the result.
        path, records = f"{root}/part-{task.partitionId():05d}-{task.taskAttemptId()}.warc.gz", 0
        store.create_dir(root, recursive=True)
        with store.open_output_stream(path, compression=None) as out:
            for batch in batches:
                for page, url, text, target in zip(*(batch.column(c) for c in ("page_id", "url", "html", "stored"))):
                    page, target = page.as_py(), target.as_py()
                    out.write(record(page, url.as_py(), text.as_py().encode(), None if page == target else target, date))
                    records += 1
        yield pa.RecordBatch.from_pydict({"path": [path], "records": [records]})

    return rows.join(stored, "digest", "left").drop("digest").mapInArrow(write, "path string, records bigint").checkpoint()


def read_archives(archives: DataFrame, folder: str) -> DataFrame:
    """All records of the archives at ``path``, in the file system of ``folder``."""
    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, _ = fs.FileSystem.from_uri(folder)
        names = [f.split()[0] for f in RECORD.split(", ")]
        kinds = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int64(), pa.string(), pa.binary()]
        for batch in batches:
            for path in batch.column("path").to_pylist():
                with store.open_input_stream(path, compression=None) as stream:
                    rows, size = [], 0
                    for member in members(stream):
                        rows.append(parse(member))
                        size += len(member)
                        if size > 8 << 20:
                            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)
                            rows, size = [], 0
                    if rows:
                        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)

    return archives.select("path").mapInArrow(read, RECORD)


def archived_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every page, written to archives under the shared folder and read back."""
    folder = run_folder(spark, "warc")
    archives = write_archives(spark.read.parquet(f"{sf_dir}/pages.parquet"), folder)
    return read_archives(archives, folder).drop("url", "payload")
