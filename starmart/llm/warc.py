"""Web archives (WARC 1.1): a writer with revisit records and a reader that salvages.

Archives are written by Spark's own writer, so they land on any file system and survive
lost executors. Every record is a gzip member of its own; members are separated by an
empty member, which readers skip. The reader checks each member, its header and its
payload digest. After a failed check it searches for the next member or version line,
goes on from there and reports the bytes it left out. Complete records of a broken member
are kept.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import re
import zlib
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm.tables import broadcast_within, stored

RECORDS_PER_FILE = 10_000
# Bytes of a page digest row as held in memory: digest, id and row overhead.
_FIRST_ROW_BYTES = 96

_MEMBER = b"\x1f\x8b\x08"
_VERSION = b"WARC/1."
# Compressed bytes read at a time.
_STEP = 1 << 16
_EMPTY_MEMBER = gzip.compress(b"", mtime=0)
_PAGE_URN = "urn:page:"
_UNSAFE_URI = re.compile(r"[\x00-\x20\x7f]")


def payload_digest(payload: bytes) -> str:
    """Bare upper-case base32 SHA-1."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _fits(stated: str, payload: bytes) -> bool:
    """Whether a payload has the stated digest, in base32 or hexadecimal; one by an unknown algorithm is not checked."""
    algorithm, _, value = stated.rpartition(":")
    name = (algorithm or "sha1").lower().replace("-", "")
    if name not in ("md5", "sha1", "sha256", "sha384", "sha512"):
        return True
    digest = hashlib.new(name, payload).digest()
    return value.lower().rstrip("=") in (digest.hex(), base64.b32encode(digest).decode().lower().rstrip("="))


def build_record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None,
                 revisit: bool, date: str) -> bytes:
    """One record: an HTTP response with its payload, or a revisit with the response's headers only."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    block = http.encode() + (b"" if revisit else payload)
    target = _UNSAFE_URI.sub(lambda m: f"%{ord(m[0]):02X}", url or "urn:none")
    lines = [
        "WARC/1.1",
        f"WARC-Type: {'revisit' if revisit else 'response'}",
        f"WARC-Record-ID: <{_PAGE_URN}{'' if page_id is None else page_id}>",
        f"WARC-Date: {date}",
        f"WARC-Target-URI: {target}",
        f"WARC-Payload-Digest: sha1:{payload_digest(payload)}",
        "Content-Type: application/http; msgtype=response",
        f"Content-Length: {len(block)}",
    ]
    if revisit:
        lines += ["WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
                  f"WARC-Refers-To: <{_PAGE_URN}{refers_to}>"]
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def write_archives(pages: DataFrame, path: str, date: str = "2024-01-01T00:00:00Z", revisit_from: int = 0,
                   records_per_file: int = RECORDS_PER_FILE) -> None:
    """Write one record per page (page_id, url, html) as gzipped archives under ``path``.

    Of the pages with equal payloads of at least ``revisit_from`` bytes, the smallest
    page_id keeps the payload and the others become revisits of it; smaller payloads are
    always kept. A null html is an empty payload. Rows that repeat the smallest page_id
    with the same payload all keep it, and so do payloads whose pages have no id.
    """
    rows = pages.select(F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("url"),
                        F.encode(F.coalesce(F.col("html").cast("string"), F.lit("")), "UTF-8").alias("payload"))
    digested = rows.withColumn("digest", F.sha1("payload"))
    first = stored(digested.where(F.octet_length("payload") >= revisit_from).groupBy("digest").agg(
        F.min("page_id").alias("first_id"), F.count(F.lit(1)).alias("copies"))
        .where("copies > 1 and first_id is not null").drop("copies"), "page-digests")
    marked = digested.join(broadcast_within(first, _FIRST_ROW_BYTES), "digest", "left").select(
        "page_id", "url", "payload",
        F.when(~F.col("page_id").eqNullSafe(F.col("first_id")), F.col("first_id")).alias("refers_to"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), 500):
                members = [
                    gzip.compress(build_record(*(x.as_py() for x in row), revisit=row[3].is_valid, date=date),
                                  6, mtime=0)
                    for row in zip(*batch.slice(start, 500).columns, strict=True)]
                yield pa.RecordBatch.from_arrays([pa.array(members, pa.binary())], names=["record"])

    # The text writer stores a value's bytes as they are, followed by the separator.
    (marked.mapInArrow(run, "record binary").select(F.col("record").cast("string").alias("record"))
     .write.option("encoding", "ISO-8859-1").option("lineSep", _EMPTY_MEMBER.decode("latin-1"))
     .option("maxRecordsPerFile", records_per_file).text(path))


class Found(NamedTuple):
    """A record, or a stretch of bytes left out, at its position in an archive file."""

    position: int
    length: int
    problem: str | None
    record_type: str | None = None
    page_id: int | None = None
    target_uri: str | None = None
    digest: str | None = None
    payload_bytes: int | None = None
    refers_to: int | None = None
    payload: bytes | None = None


def _page_of(urn: str | None) -> int | None:
    found = re.fullmatch(rf"<{_PAGE_URN}(-?\d+)>", urn or "")
    return int(found[1]) if found else None


def _parse(data: bytes, at: int) -> tuple[int, dict | str]:
    """The record at ``at`` of uncompressed bytes: where it ends, and its fields or what is wrong."""
    if not data.startswith(_VERSION, at):
        return at, "no version line"
    head_end = data.find(b"\r\n\r\n", at)
    if head_end < 0:
        return at, "header not closed"
    lines = data[at:head_end].decode("utf-8", "replace").split("\r\n")[1:]
    fields = {k.strip().lower(): v.strip() for k, sep, v in (x.partition(":") for x in lines) if sep}
    if not fields.get("content-length", "").isdigit():
        return at, "no content length"
    begin = head_end + 4
    end = begin + int(fields["content-length"])
    if data[end:end + 4] != b"\r\n\r\n":
        return at, "block length is wrong"
    # Only an HTTP message has headers of its own before the payload.
    http, body = b"", data[begin:end]
    if fields.get("content-type", "").lower().startswith("application/http"):
        http, _, body = body.partition(b"\r\n\r\n")
    size = re.search(rb"(?i)\r\ncontent-length: *(\d+)", http)
    revisit = fields.get("warc-type") == "revisit"
    stated = fields.get("warc-payload-digest", "").removeprefix("sha1:")
    if not revisit and stated and not _fits(stated, body):
        return at, "payload digest differs"
    return end + 4, {
        "record_type": fields.get("warc-type"), "page_id": _page_of(fields.get("warc-record-id")),
        "target_uri": fields.get("warc-target-uri"), "digest": stated or None,
        "payload_bytes": int(size[1]) if revisit and size else len(body),
        "refers_to": _page_of(fields.get("warc-refers-to")), "payload": None if revisit else body}


def _records(data: bytes) -> Iterator[Found]:
    """Records of uncompressed bytes; after a failed check, on from the next version line."""
    at = 0
    while at < len(data):
        end, found = _parse(data, at)
        if isinstance(found, dict):
            yield Found(at, end - at, None, **found)
            at = end
            continue
        after = data.find(_VERSION, at + 1)
        after = len(data) if after < 0 else after
        yield Found(at, after - at, found)
        at = after


def _inflate(data: bytes, at: int) -> tuple[bytes, int, str | None]:
    """Content of the gzip member at ``at``, where it ends or breaks, and what is wrong with it."""
    member, parts, fed = zlib.decompressobj(31), [], at
    try:
        while not member.eof and fed < len(data):
            parts.append(member.decompress(data[fed:fed + _STEP]))
            fed = min(len(data), fed + _STEP)
    except zlib.error as error:
        # The failed call returned nothing: go through its bytes singly, up to the break.
        member = zlib.decompressobj(31)
        for start in range(at, fed, _STEP):
            member.decompress(data[start:start + _STEP])
        try:
            while True:
                parts.append(member.decompress(data[fed:fed + 1]))
                fed += 1
        except zlib.error:
            return b"".join(parts), fed, str(error)
    return b"".join(parts), fed - len(member.unused_data), None if member.eof else "member is cut off"


def _of_broken_member(content: bytes, problem: str) -> Iterator[Found]:
    """Complete records in what a broken member still gave.

    Damage may show only after wrong bytes were given out, so a record that no digest
    confirms carries the problem.
    """
    for found in _records(content):
        if found.problem is None:
            sound = found.digest and found.record_type != "revisit"
            yield found if sound else found._replace(problem=f"not confirmed: {problem}")


def salvage(data: bytes) -> Iterator[Found]:
    """Every record that can be read from an archive file, compressed or not, and every gap.

    Each position is judged on its own: a record starts with a version line or lies in a
    gzip member. Positions and lengths are those in the file; records of one member share
    its own. Records and gaps together cover the file, but for empty members.
    """
    marks = {_VERSION: -1, _MEMBER: -1}

    def following(start: int) -> int:
        for mark, place in marks.items():
            if place < start:
                found = data.find(mark, start)
                marks[mark] = len(data) if found < 0 else found
        return min(marks.values())

    at, gap, problem = 0, None, ""
    while at < len(data):
        wrong, resume, records = "no version line", at + 1, iter(())
        if data.startswith(_VERSION, at):
            end, fields = _parse(data, at)
            wrong = fields if isinstance(fields, str) else None
            if wrong is None:
                records = iter([Found(at, end - at, None, **fields)])
        elif data.startswith(_MEMBER, at):
            content, end, wrong = _inflate(data, at)
            if wrong:
                for found in _of_broken_member(content, wrong):
                    yield found._replace(position=at, length=end - at)
            elif content and _VERSION not in content:
                wrong, resume = "member without records", end
            else:
                records = (found._replace(position=at, length=end - at) for found in _records(content))
        if wrong:
            if gap is None:
                gap, problem = at, wrong
            at = following(resume)
            continue
        if gap is not None:
            yield Found(gap, at - gap, problem)
            gap = None
        yield from records
        at = end
    if gap is not None:
        yield Found(gap, len(data) - gap, problem)


_SCHEMA = ("file string, position long, length long, problem string, record_type string, page_id long, "
           "target_uri string, payload_digest string, payload_bytes long, refers_to long, payload binary")


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Records of the archive files under ``path``; rows with a ``problem`` are quarantined gaps.

    Each file is read whole by one task, so archives should stay well below an
    executor's memory, as those of ``write_archives`` do. An empty file gives no rows.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, content in zip(*batch.columns, strict=True):
                rows: list[tuple] = []
                held = 0
                for found in salvage(content.as_py()):
                    rows.append((name.as_py(), *found))
                    held += len(found.payload or b"")
                    if held > 4 << 20:
                        yield _table(rows)
                        rows, held = [], 0
                if rows:
                    yield _table(rows)

    return spark.read.format("binaryFile").load(path).select("path", "content").mapInArrow(run, _SCHEMA)


def _table(rows: list[tuple]) -> pa.RecordBatch:
    kinds = {"string": pa.string(), "long": pa.int64(), "binary": pa.binary()}
    fields = [x.split() for x in _SCHEMA.split(", ")]
    return pa.RecordBatch.from_arrays(
        [pa.array(column, kinds[kind]) for column, (_, kind) in zip(zip(*rows, strict=True), fields, strict=True)],
        names=[name for name, _ in fields])
