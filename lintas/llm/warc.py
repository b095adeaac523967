"""WARC archives of web pages: a writer with revisit records, and a reader that salvages damaged archives.

The reader checks every record: the compressed member ends where it should, the version line and lengths are
right, and the payload has its digest.  After a failed check it searches for the next gzip member or version
line that starts a valid record, goes on from there, and reports the bytes between as a quarantined gap.
"""

from __future__ import annotations

import base64
import hashlib
import re
import zlib
from collections.abc import Iterable, Iterator
from datetime import datetime, timezone
from urllib.parse import quote

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .common import Stored, by_file, text_blocks, work_path
from .files import open_file, write_file

# Payloads shorter than this are always stored in full.
REVISIT_BYTES = 1000
# A new archive is begun after about this many bytes of payload.
ARCHIVE_BYTES = 64_000_000
CHUNK = 1 << 18
STARTS = re.compile(rb"\x1f\x8b\x08|WARC/1\.")
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
HTTP_TYPE = "application/http;msgtype=response"
# Digests of other algorithms are returned unchecked.
ALGORITHMS = {"md5", "sha1", "sha224", "sha256", "sha384", "sha512"}


def record_bytes(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """One gzip member with a response record, or a revisit record when ``refers_to`` is given.

    A revisit keeps the HTTP header, with the length of the payload that it leaves out.
    """
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    block = (f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n").encode()
    head = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
            f"WARC-Record-ID: <urn:page:{'' if page_id is None else page_id}>", f"WARC-Date: {date}",
            f"WARC-Payload-Digest: sha1:{digest}", f"Content-Type: {HTTP_TYPE}"]
    if url is not None:
        head.append(f"WARC-Target-URI: {quote(url, safe=':/?#[]@!$&()*+,;=%~' + chr(39))}")
    if refers_to is None:
        block += payload
    else:
        head += [f"WARC-Refers-To: <urn:page:{refers_to}>", f"WARC-Profile: {PROFILE}"]
    head.append(f"Content-Length: {len(block)}")
    packer = zlib.compressobj(3, zlib.DEFLATED, 31)
    return packer.compress("\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n") + packer.flush()


def revisits(pages: DataFrame, min_bytes: int = REVISIT_BYTES) -> DataFrame:
    """(page_id, digest, refers_to) of pages whose payload is stored with the page of the largest page_id."""
    digests = pages.where(F.octet_length("html") >= min_bytes).select("page_id", F.sha1("html").alias("digest"))
    latest = digests.groupBy("digest").agg(F.max("page_id").alias("refers_to"), F.count(F.lit(1)).alias("n")).where("n > 1")
    return digests.join(latest, "digest").where("page_id < refers_to").select("page_id", "digest", "refers_to").distinct()


def write_archives(pages: DataFrame, path: str | None = None, min_bytes: int = REVISIT_BYTES,
                   date: str | None = None) -> DataFrame:
    """Write one record per page; returns the archives (path, records, bytes).

    A null html is an empty payload.  Pages without a page_id are stored in full under an empty id.  Rows that
    repeat a page are all written; those with the largest page_id of their payload are all responses.
    """
    spark = pages.sparkSession
    folder, moment = path or work_path(spark, "warc"), date or datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, number, records, size = TaskContext.get().partitionId(), 0, [], 0

        def archive() -> pa.RecordBatch:
            target = f"{folder}/part-{task:06d}-{number:04d}.warc.gz"
            written = write_file(target, records)
            return pa.record_batch([[target], [len(records)], [written]], ["path", "records", "bytes"])

        for block in text_blocks(batches, "html"):
            for row in block.to_pylist():
                payload = (row["html"] or "").encode()
                records.append(record_bytes(row["page_id"], row["url"], payload, row["refers_to"], moment))
                size += len(payload)
            if size >= ARCHIVE_BYTES:
                yield archive()
                number, records, size = number + 1, [], 0
        if records:
            yield archive()

    stored = Stored(spark, "warc-plan")
    again = stored.keep(revisits(pages, min_bytes)).withColumnRenamed("digest", "of")
    plain = pages.select("page_id", "url", "html").withColumn("of", F.sha1("html"))
    planned = plain.join(again, ["page_id", "of"], "left").select("page_id", "url", "html", "refers_to")
    return stored.keep(planned.mapInArrow(run, "path string, records long, bytes long"))


class Damaged(ValueError):
    """Bytes that are no valid record; the message says which check failed."""


def _hex_digest(told: str, size: int) -> str:
    """A digest of ``size`` bytes, told in hexadecimal, base32 or base64, in hexadecimal; as told if it is none."""
    bare = told.rstrip("=")
    try:
        if len(bare) == -(-size * 8 // 5):
            return base64.b32decode(bare.upper() + "=" * (-len(bare) % 8)).hex()
        if len(bare) == -(-size * 4 // 3):
            return base64.urlsafe_b64decode(bare.replace("+", "-").replace("/", "_") + "=" * (-len(bare) % 4)).hex()
    except ValueError:
        return told
    return told.lower()


def _parse(data: bytes, begin: int = 0) -> tuple[dict, int]:
    """The record at ``begin`` in ``data`` and the place behind it."""
    if not data.startswith(b"WARC/1.", begin):
        raise Damaged("no version line")
    end = data.find(b"\r\n\r\n", begin)
    if end < 0:
        raise Damaged("header does not end")
    lines = data[begin:end].decode("utf-8", "replace").split("\r\n")[1:]
    head = {k.strip().lower(): v.strip() for k, _, v in (line.partition(":") for line in lines)}
    if not head.get("content-length", "").isdigit():
        raise Damaged("no content length")
    start, stop = end + 4, end + 4 + int(head["content-length"])
    if data[stop:stop + 4] != b"\r\n\r\n":
        raise Damaged("record is shorter or longer than its content length")
    block = data[start:stop]
    http, _, payload = block.partition(b"\r\n\r\n") if head.get("content-type", "").startswith("application/http") \
        else (b"", b"", block)
    name, _, digest = head.get("warc-payload-digest", "").rpartition(":")
    name = name.lower().replace("-", "") or "sha1"
    if name in ALGORITHMS:
        digest = _hex_digest(digest, hashlib.new(name).digest_size)
    kind, size = head.get("warc-type"), len(payload)
    if kind == "revisit":
        told = re.search(rb"(?im)^content-length:\s*(\d+)", http)
        size, payload = int(told[1]) if told else None, None
    elif name in ALGORITHMS:
        actual = hashlib.new(name, payload).hexdigest()
        if digest and digest != actual:
            raise Damaged("payload differs from its digest")
        digest = actual
    return {"record_id": head.get("warc-record-id"), "url": head.get("warc-target-uri"), "record_type": kind,
            "refers_to": head.get("warc-refers-to"), "payload_digest": digest, "payload_bytes": size,
            "payload": payload}, stop + 4


def _member_records(data: bytes) -> list[dict]:
    """The valid records of an unpacked gzip member, and a row with ``gap`` set for each stretch between them."""
    rows, at, gap = [], 0, None
    while 0 <= at < len(data):
        try:
            record, end = _parse(data, at)
        except Damaged as error:
            gap, at = gap or error, data.find(b"WARC/1.", at + 1)
            continue
        rows += [{"gap": str(gap)}, record] if gap else [record]
        at, gap = end, None
    if gap and not rows:
        raise gap
    return rows + [{"gap": str(gap)}] if gap else rows


def _records_at(file, at: int, size: int) -> tuple[list[dict], int]:
    """The valid record that starts at byte ``at``, or all of the gzip member there, and the byte behind."""
    data, position = b"", at
    if file.read_at(min(3, size - at), at) == b"\x1f\x8b\x08":
        unpacker, parts = zlib.decompressobj(31), []
        while not unpacker.eof:
            chunk = file.read_at(min(CHUNK, size - position), position)
            if not chunk:
                raise Damaged("compressed member is cut off")
            position += len(chunk)
            try:
                parts.append(unpacker.decompress(chunk))
            except zlib.error as error:
                raise Damaged("compressed member is damaged") from error
            if len(parts) == 1 and not parts[0].startswith(b"WARC/1."[:len(parts[0])]):
                raise Damaged("no version line")
        return _member_records(b"".join(parts)), position - len(unpacker.unused_data)
    while True:  # plain text: read on until the record is whole
        chunk = file.read_at(min(max(CHUNK, len(data)), size - position), position)
        data, position = data + chunk, position + len(chunk)
        try:
            record, length = _parse(data)
            return [record], at + length
        except Damaged:
            wanted = re.search(rb"(?im)^content-length:\s*(\d+)\r\n", data[:data.find(b"\r\n\r\n") + 2])
            short = data.startswith(b"WARC/1.") and (not wanted or len(data) < int(wanted[1]) + CHUNK)
            if not chunk or not short or at + (int(wanted[1]) if wanted else 0) > size:
                raise


def salvage(file) -> Iterator[dict]:
    """All valid records of an open archive, and a row with ``gap`` set for each stretch of bytes left out.

    Rows from one gzip member all have the bytes of that member.
    """
    size, at, gap, reason = file.size(), 0, None, None
    while at < size:
        try:
            records, end = _records_at(file, at, size)
        except Damaged as error:
            if gap is None:
                gap, reason = at, str(error)
            at += 1
            while at < size:  # the next place where a record may start
                window = file.read_at(min(CHUNK, size - at), at)
                found = STARTS.search(window)
                if found:
                    at += found.start()
                    break
                at = size if at + len(window) >= size else at + len(window) - 6
            continue
        if gap is not None:
            yield {"first_byte": gap, "end_byte": at, "gap": reason}
            gap = None
        for record in records:
            yield {"first_byte": at, "end_byte": end, **record}
        at = end
    if gap is not None:
        yield {"first_byte": gap, "end_byte": size, "gap": reason}


FIELDS = {"first_byte": pa.int64(), "end_byte": pa.int64(), "gap": pa.string(), "record_id": pa.string(),
          "url": pa.string(), "record_type": pa.string(), "refers_to": pa.string(), "payload_digest": pa.string(),
          "payload_bytes": pa.int64(), "payload": pa.binary()}


def read_archives(archives: DataFrame, payloads: bool = True) -> DataFrame:
    """Records and gaps of the archives in column ``path``; one row per record, and per gap with ``gap`` set.

    ``payloads=False`` checks payloads but does not return them.
    """
    fields = {k: t for k, t in FIELDS.items() if payloads or k != "payload"}

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path in batch.column("path").to_pylist():
                rows, size = [], 0

                def out() -> pa.RecordBatch:
                    return pa.record_batch([pa.array([path] * len(rows), pa.string()),
                                            *(pa.array([r.get(k) for r in rows], t) for k, t in fields.items())],
                                           ["path", *fields])

                for row in salvage(open_file(path)):
                    if not payloads:
                        row.pop("payload", None)
                    rows.append(row)
                    size += len(row.get("payload") or b"") + 100
                    if size > 8_000_000:
                        yield out()
                        rows, size = [], 0
                yield out()

    kinds = {pa.int64(): "long", pa.string(): "string", pa.binary(): "binary"}
    return by_file(archives.select("path")).mapInArrow(
        run, "path string, " + ", ".join(f"{k} {kinds[t]}" for k, t in fields.items()))


def page_records(records: DataFrame) -> DataFrame:
    """The records of pages with page ids as numbers: (page_id, payload_bytes, payload_digest, record_type, refers_to)."""
    number = lambda name: F.expr(f"try_cast(regexp_extract({name}, 'urn:page:([0-9-]+)', 1) as long)")
    return records.where("gap is null").select(
        number("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        number("refers_to").alias("refers_to"))


def archive_and_read(pages: DataFrame) -> DataFrame:
    """Write all pages to archives below the shared checkpoint folder and read their records back."""
    return page_records(read_archives(write_archives(pages), payloads=False))
