"""WARC archives of web pages: writing them with repeated payloads stored once, and a splittable reader.

Every record is its own gzip member, as the format advises, so archives can be read from any
byte on: a task scans its byte range for the gzip magic, keeps candidates that decode to a
record header, and owns the records that start inside its range.
"""

from __future__ import annotations

import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trueup.llm.tables import load
from trueup.sources.sinks import new_run_folder, tables_root

#: Payloads from this size on are stored once; later copies become revisit records.
MIN_REVISIT_BYTES = 100
SPLIT_BYTES = 16 << 20
MAGIC = b"\x1f\x8b\x08"

_BLOCK = 1 << 20
#: A gzip member ends in the top byte of its size, which is zero below this size.
_MEMBER_BYTES = (1 << 24) - 1

RECORD_TYPE = ("record_id string, record_type string, target_uri string, payload_digest string, "
               "payload_bytes bigint, refers_to string, payload binary")


def _record(page_id: int, url: str | None, payload: bytes, digest: str, size: int, refers_to: int | None) -> bytes:
    clean = (url or "").replace("\r", "%0D").replace("\n", "%0A")
    headers = [
        ("WARC-Type", "response" if refers_to is None else "revisit"),
        ("WARC-Record-ID", f"<urn:page:{page_id}>"), ("WARC-Date", "1970-01-01T00:00:00Z"),
        ("WARC-Target-URI", clean), ("WARC-Payload-Digest", f"sha256:{digest}"), ("X-Payload-Length", size),
        *([] if refers_to is None else [("WARC-Refers-To", f"<urn:page:{refers_to}>"), (
            "WARC-Profile", "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")]),
        ("Content-Type", "text/html; charset=utf-8"), ("Content-Length", len(payload))]
    return b"WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in headers).encode() + b"\r\n" + payload + b"\r\n\r\n"


def _members(record: bytes) -> Iterator[bytes]:
    """A record as one gzip member, or as several where it is very long."""
    for i in range(0, len(record), _MEMBER_BYTES):
        packer = zlib.compressobj(6, zlib.DEFLATED, 31)
        yield packer.compress(record[i:i + _MEMBER_BYTES]) + packer.flush()


def write_archives(pages: DataFrame, folder: str) -> None:
    """Write one record per row of `pages` (page_id, url, html) as .warc.gz files into a new folder.

    Null html is an empty payload. Of equal payloads of MIN_REVISIT_BYTES or more, the one with
    the smallest page_id is a response and the others are revisits that refer to it. Spark's text
    writer stores the files, so that lost tasks leave nothing behind and any file system will do:
    it ends each row with a zero byte, which is the last byte of every member.
    """
    rows = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("html"))
    rows = rows.withColumn("size", F.octet_length("html").cast("long")).withColumn("digest", F.sha2("html", 256))
    first = (rows.where(F.col("size") >= MIN_REVISIT_BYTES).groupBy("digest")
             .agg(F.min("page_id").alias("first_id"), F.count(F.lit(1)).alias("copies"))
             .where("copies > 1").select(F.col("digest").alias("copied"), "first_id"))
    joined = rows.join(first, F.col("digest") == F.col("copied"), "left").select(
        "page_id", "url", "size", "digest",
        F.when(F.col("first_id") != F.col("page_id"), F.col("first_id")).alias("refers_to"),
        F.when(F.col("first_id") != F.col("page_id"), "").otherwise(F.col("html")).alias("html"))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for page_id, url, size, digest, refers_to, html in zip(*batch.columns, strict=True):
                record = _record(page_id.as_py(), url.as_py(), html.as_py().encode(), digest.as_py(), size.as_py(),
                                 refers_to.as_py())
                yield pa.RecordBatch.from_pydict({"member": [m[:-1] for m in _members(record)]})

    (joined.mapInArrow(pack, "member binary").select(F.col("member").cast("string").alias("value"))
     .write.option("lineSep", "\0").option("compression", "none").text(folder))


class _File:
    """Sequential blocks of a file from some byte on, with what was read ahead."""

    def __init__(self, source, start: int):
        source.seek(start)
        self.source, self.position, self.buffer = source, start, b""

    def more(self) -> bool:
        block = self.source.read(_BLOCK)
        self.buffer += block
        return bool(block)

    def drop(self, n: int) -> None:
        self.buffer, self.position = self.buffer[n:], self.position + n


def _inflate(file: _File, limit: int | None = None) -> tuple[bytes, int] | None:
    """Decode the member at the front: its content (the first `limit` bytes) and its packed length.

    None if it is no gzip member.
    """
    unpacker, parts, used, got = zlib.decompressobj(31), [], 0, 0
    try:
        while not unpacker.eof and (limit is None or got < limit):
            if used >= len(file.buffer) and not file.more():
                return None
            piece = unpacker.decompress(file.buffer[used:used + _BLOCK], 0 if limit is None else limit - got)
            used = min(len(file.buffer), used + _BLOCK) - len(unpacker.unused_data) - len(unpacker.unconsumed_tail)
            parts.append(piece)
            got += len(piece)
    except zlib.error:
        return None
    return b"".join(parts), used


def records_of_range(source, start: int, end: int) -> Iterator[bytes]:
    """Unpacked records whose first byte lies in [start, end) of an archive."""
    file = _File(source, start)
    while file.position < end:
        at = file.buffer.find(MAGIC)
        if at < 0:
            file.drop(max(0, len(file.buffer) - len(MAGIC) + 1))
            if not file.more():
                return
            continue
        file.drop(at)
        if file.position >= end:
            return
        head = _inflate(file, 8)
        if head is None or not head[0].startswith(b"WARC/1."):
            file.drop(1)
            continue
        if (whole := _inflate(file)) is None:
            file.drop(1)
            continue
        record, used = whole
        parts, size = [record], len(record)
        file.drop(used)
        # a record that is longer than a member goes on in members without a header
        head_end = record.index(b"\r\n\r\n") + 4
        length = int(next(x for x in record[:head_end].split(b"\r\n") if x.lower().startswith(b"content-length:"))[15:])
        while size < head_end + length + 4 and (whole := _inflate(file)) is not None:
            parts.append(whole[0])
            size += len(whole[0])
            file.drop(whole[1])
        yield b"".join(parts)


def parse_record(record: bytes) -> tuple[dict[str, str], bytes]:
    """Headers by lower-case name, and the payload."""
    head, _, rest = record.partition(b"\r\n\r\n")
    headers = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    headers = {k.lower(): v for k, v in headers.items()}
    return headers, rest[:int(headers["content-length"])]


def read_archives(spark: SparkSession, folder: str, split_bytes: int = SPLIT_BYTES) -> DataFrame:
    """All records of the archives in `folder`, read in ranges of `split_bytes`.

    Columns: RECORD_TYPE. A revisit has an empty payload; its digest and payload_bytes are those
    of the payload that it stands for.
    """
    files = spark.read.format("binaryFile").load(folder).select("path", "length")
    ranges = (files.where("length > 0").select("path", "length", F.explode(F.sequence(
        F.lit(0).cast("long"), F.col("length") - 1, F.lit(split_bytes).cast("long"))).alias("start")))
    tasks = max(1, ranges.count())

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([(n, pa.string()) for n in ("record_id", "record_type", "target_uri", "payload_digest")]
                           + [("payload_bytes", pa.int64()), ("refers_to", pa.string()), ("payload", pa.binary())])
        for batch in batches:
            for path, start in zip(batch[0].to_pylist(), batch[1].to_pylist(), strict=True):
                system, name = fs.FileSystem.from_uri(path if "://" in path else path.replace("file:", "file://", 1))
                with system.open_input_file(name) as source:
                    for record in records_of_range(source, start, start + split_bytes):
                        h, payload = parse_record(record)
                        yield pa.RecordBatch.from_pylist([{
                            "record_id": h["warc-record-id"], "record_type": h["warc-type"],
                            "target_uri": h.get("warc-target-uri"), "payload": payload,
                            "payload_digest": h.get("warc-payload-digest"), "refers_to": h.get("warc-refers-to"),
                            "payload_bytes": int(h.get("x-payload-length", len(payload)))}], schema)

    return ranges.select("path", "start").repartition(tasks, "path", "start").mapInArrow(scan, RECORD_TYPE)


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive every page, read the archives back, and report each record by its page."""
    folder = new_run_folder(tables_root(spark), f"page-archives-{uuid.uuid4().hex[:4]}")
    write_archives(load(spark, tables_dir, "pages"), folder)

    def page(column: str):
        return F.regexp_extract(column, r"^<urn:page:(-?\d+)>$", 1).cast("long")

    revisit = F.col("record_type") == "revisit"
    return read_archives(spark, folder).select(
        page("record_id").alias("page_id"),
        F.when(revisit, F.col("payload_bytes")).otherwise(F.octet_length("payload")).cast("long").alias("payload_bytes"),
        F.when(revisit, F.substring("payload_digest", 8, 64)).otherwise(F.sha2("payload", 256)).alias("payload_digest"),
        "record_type", F.when(revisit, page("refers_to")).alias("refers_to"))
