"""Write pages as WARC archives, and read archives back even where they are damaged.

Every record is a gzip member of its own. Of pages with the same payload one is archived whole
and the others as revisits that refer to it. The reader checks each record: compression,
version line, lengths and digests. Where a check fails, it searches for the next member or
version line that begins a valid record, goes on from there, and reports the bytes in between.
"""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterable, Iterator
from datetime import datetime, timezone

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from callcast.llm.storage import open_folder, stored

FILE_BYTES = 1 << 30
"""Size from which a task begins another archive."""

BATCH_BYTES = 8 << 20
_ID = "urn:page:"
_HTTP = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {}\r\n\r\n"
_READ = pa.schema(
    [("file", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("problem", pa.string()), ("type", pa.string()), ("record_id", pa.string())]
    + [("url", pa.string()), ("refers_to", pa.string()), ("payload_digest", pa.string()), ("payload_bytes", pa.int64()), ("payload", pa.binary())]
)


def _sha1(data: bytes) -> str:
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def _record(key: int | None, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """One record as a gzip member; a revisit has the payload's digest and length but not the payload."""
    block = _HTTP.format(len(payload)).encode() + (payload if refers_to is None else b"")
    head = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": f"<{_ID}{key}>" if key is not None else f"<urn:uuid:{uuid.uuid4()}>",
        "WARC-Date": date,
        "WARC-Payload-Digest": f"sha1:{_sha1(payload)}",
        "WARC-Block-Digest": f"sha1:{_sha1(block)}",
        "Content-Type": "application/http;msgtype=response",
        "Content-Length": len(block),
    }
    if url is not None:
        head["WARC-Target-URI"] = re.sub(r"[\x00-\x20\x7f]", lambda c: f"%{ord(c[0]):02X}", url)
    if refers_to is not None:
        head["WARC-Refers-To"] = f"<{_ID}{refers_to}>"
        head["WARC-Profile"] = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
    lines = "".join(f"{name}: {value}\r\n" for name, value in head.items())
    pack = zlib.compressobj(6, zlib.DEFLATED, 31)
    return pack.compress(b"WARC/1.1\r\n" + lines.encode() + b"\r\n" + block + b"\r\n\r\n") + pack.flush()


def _revisits(pages: DataFrame, min_bytes: int) -> DataFrame:
    """Pages (key, digest) whose payload a page with a larger key has too, and the largest such key."""
    seen = pages.where(F.col("key").isNotNull() & (F.octet_length("payload") >= min_bytes)).select("digest", "key").distinct()
    latest = seen.groupBy("digest").agg(F.max("key").alias("refers_to"), F.min("key").alias("_least"))
    latest = latest.where("_least < refers_to").drop("_least")
    return seen.join(latest, "digest").where("key < refers_to").select("key", "digest", "refers_to")


def write_archives(pages: DataFrame, folder: str, *, key: str = "page_id", url: str = "url", payload: str = "html", min_bytes: int = 0) -> list[str]:
    """Archive every page in ``folder``, which all executors must see; returns the files' names.

    Of pages with equal payloads of ``min_bytes`` bytes or more, those with the largest integer
    key are written whole (response) and the others refer to it (revisit). Text is written as
    UTF-8, and a null payload is empty. Pages without a key are always written whole. Only keys
    and digests are compared between pages. A task that runs again replaces its own files.
    """
    content = F.coalesce(F.col(payload).cast("binary"), F.lit(b""))
    rows = pages.select(F.col(key).cast("long").alias("key"), F.col(url).cast("string").alias("url"), content.alias("payload"))
    rows = rows.withColumn("digest", F.sha2("payload", 256))
    revisits = stored(_revisits(rows, min_bytes), "revisits")
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, path = open_folder(folder)
        files.create_dir(path)
        part, number, out, attempt = TaskContext.get().partitionId(), 0, None, ""

        def close() -> pa.RecordBatch:
            out.close()
            name = f"pages-{part:07d}-{number:04d}.warc.gz"
            files.move(attempt, f"{path}/{name}")
            return pa.RecordBatch.from_pydict({"name": [name]})

        for batch in batches:
            for row in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                if out is None:
                    attempt = f"{path}/.{uuid.uuid4().hex}"
                    out = files.open_output_stream(attempt)
                out.write(_record(*row, date))
                if out.tell() >= FILE_BYTES:
                    yield close()
                    out, number = None, number + 1
        if out is not None:
            yield close()

    placed = rows.join(revisits, ["key", "digest"], "left").select("key", "url", "payload", "refers_to")
    return sorted(r["name"] for r in placed.mapInArrow(write, "name string").collect())


class _Damaged(Exception):
    """A record that fails a check."""


class _Archive:
    """A file's records from any place, read through one window of its bytes."""

    WINDOW, STEP = 1 << 20, 1 << 14

    def __init__(self, source: pa.NativeFile):
        self.source, self.size = source, source.size()
        self.first, self.window = 0, b""

    def _read(self, at: int, number: int) -> bytes:
        """Up to ``number`` bytes; fewer at the end of the window or file."""
        if not self.first <= at < self.first + len(self.window):
            self.first, self.window = at, self.source.read_at(self.WINDOW, at)
        return self.window[at - self.first : at - self.first + number]

    def _search(self, at: int) -> int:
        """The next place from ``at`` on that may begin a record, or the end."""
        while at < self.size:
            part = self.source.read_at(self.WINDOW, at)
            found = re.search(rb"\x1f\x8b\x08|WARC/1\.", part)
            if found:
                return at + found.start()
            at += max(len(part) - 6, 1)
        return self.size

    def _member(self, at: int) -> tuple[bytes, int]:
        unpack, parts = zlib.decompressobj(31), []
        while not unpack.eof:
            part = self._read(at, self.STEP)
            if not part:
                raise _Damaged("cut off")
            try:
                parts.append(unpack.decompress(part))
            except zlib.error as error:
                raise _Damaged("compression") from error
            at += len(part)
        return b"".join(parts), at - len(unpack.unused_data)

    def _plain(self, at: int) -> tuple[bytes, int]:
        """An uncompressed record: its head says how long it is."""
        data, end = b"", at
        while b"\r\n\r\n" not in data and (part := self._read(end, self.STEP)) and len(data) < self.WINDOW:
            data, end = data + part, end + len(part)
        length = re.search(rb"\r\ncontent-length: *([0-9]{1,18})\r\n", data.partition(b"\r\n\r\n")[0] + b"\r\n", re.IGNORECASE)
        if not length:
            raise _Damaged("header")
        total = data.index(b"\r\n\r\n") + 8 + int(length[1]) if b"\r\n\r\n" in data else self.size
        if at + total > self.size:
            raise _Damaged("cut off")
        return self.source.read_at(total, at), at + total

    def record(self, at: int) -> tuple[dict, int]:
        """The valid record at a place, and where it ends."""
        start = self._read(at, 5)
        if not start.startswith((b"\x1f\x8b", b"WARC/")):
            raise _Damaged("no record")
        data, end = self._plain(at) if start == b"WARC/" else self._member(at)
        lines, _, block = data.partition(b"\r\n\r\n")
        version, *lines = lines.decode("utf-8", "replace").split("\r\n")
        head = {name.strip().lower(): value.strip() for name, _, value in (line.partition(":") for line in lines)}
        length = head.get("content-length", "")
        if not re.fullmatch(r"WARC/1\.[0-9]", version) or not length.isdecimal():
            raise _Damaged("header")
        if len(block) != int(length) + 4 or not block.endswith(b"\r\n\r\n"):
            raise _Damaged("length")
        block = block[:-4]
        if head.get("content-type", "").startswith("application/http"):
            http, _, payload = block.partition(b"\r\n\r\n")
        else:
            http, payload = b"", block
        revisit = head.get("warc-type") == "revisit"
        digest = head.get("warc-payload-digest", "").removeprefix("sha1:") or None
        for name, content in (("warc-block-digest", block), ("warc-payload-digest", payload)):
            if head.get(name, "").startswith("sha1:") and not (revisit and content is payload) and head[name] != f"sha1:{_sha1(content)}":
                raise _Damaged("digest")
        full = re.search(rb"\r\ncontent-length: *([0-9]{1,18})", http, re.IGNORECASE) if revisit else None
        ids = {column: head[name].strip("<>") if name in head else None for column, name in (("record_id", "warc-record-id"), ("refers_to", "warc-refers-to"))}
        size = int(full[1]) if full else None if revisit else len(payload)
        return {"type": head.get("warc-type"), "url": head.get("warc-target-uri"), "payload_digest": digest, "payload_bytes": size, "payload": None if revisit else payload} | ids, end

    def __iter__(self) -> Iterator[dict]:
        """All valid records in order, and the gaps between them with the problem that began each."""
        at, gap = 0, None
        while at < self.size:
            try:
                found, end = self.record(at)
            except _Damaged as problem:
                gap = gap or {"start": at, "problem": str(problem)}
                at = self._search(at + 1)
                continue
            if gap:
                yield gap | {"end": at}
                gap = None
            yield found | {"start": at, "end": end}
            at = end
        if gap:
            yield gap | {"end": self.size}


def read_archives(spark: SparkSession, folder: str, names: list[str]) -> DataFrame:
    """All records of WARC files, compressed or not, and what couldn't be read.

    Every row has its file and its place there (start, end: bytes). ``problem`` is null for
    records. Otherwise the row is a gap that no valid record covers: a record there was cut off,
    or its compression, header, length or digest is wrong. Revisits have no payload but, like
    others, its digest and length. ``page_key`` turns record and refers_to ids back into keys.
    A record that is stored inside a damaged one can come to light as a record of its own.
    """

    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, path = open_folder(folder)
        for batch in batches:
            for name in batch.column(0).to_pylist():
                with files.open_input_file(f"{path}/{name}") as source:
                    rows, size = [], 0
                    for found in _Archive(source):
                        rows.append(found | {"file": name})
                        size += len(found.get("payload") or b"") + 500
                        if size > BATCH_BYTES:
                            yield pa.RecordBatch.from_pylist(rows, _READ)
                            rows, size = [], 0
                    yield pa.RecordBatch.from_pylist(rows, _READ)

    listed = spark.createDataFrame([(name,) for name in names], "name string")
    schema = "file string, start long, end long, problem string, type string, record_id string, url string, refers_to string, payload_digest string, payload_bytes long, payload binary"
    return listed.mapInArrow(read, schema)


def page_key(record_id: str) -> Column:
    """Column with the key of the page that a record id stands for; null for foreign ids."""
    return F.regexp_extract(record_id, f"^{_ID}(-?[0-9]+)$", 1).try_cast("long")
