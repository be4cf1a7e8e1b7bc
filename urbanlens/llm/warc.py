"""WARC archives: pages become records, one gzip member each, and archives are read back record by record.

Spark's text writer stores the archives, so they reach any store that Spark can write to and a lost task
leaves no half-written file. It ends every row with a separator; a gzip member ends with a zero byte
(the high byte of a length under 16 MB), so that byte serves as the separator and the files are plain
concatenations of members.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

CHUNK = 65_536
EMPTY_MEMBER = gzip.compress(b"", mtime=0)
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def digest(data: bytes) -> str:
    """SHA-1 in upper-case base32, as archives write it."""
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def _header(first: str, fields: dict[str, object]) -> bytes:
    lines = [first, *(f"{k}: {v}" for k, v in fields.items() if v is not None)]
    return "\r\n".join(lines).encode() + b"\r\n\r\n"


def _one_line(value: str | None) -> str | None:
    return None if value is None else "".join(value.splitlines())


def write_record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, revisit: bool, date: str) -> bytes:
    """One gzip member that holds a response, or a revisit, which has the HTTP header but no payload."""
    block = _header("HTTP/1.1 200 OK", {"Content-Type": "text/html; charset=utf-8", "Content-Length": len(payload)})
    block += b"" if revisit else payload
    record = _header("WARC/1.1", {
        "WARC-Type": "revisit" if revisit else "response",
        "WARC-Record-ID": f"<urn:page:{'' if page_id is None else page_id}>",
        "WARC-Date": date,
        "WARC-Target-URI": _one_line(url),
        "WARC-Profile": PROFILE if revisit else None,
        "WARC-Refers-To": f"<urn:page:{refers_to}>" if revisit else None,
        "WARC-Payload-Digest": f"sha1:{digest(payload)}",
        "WARC-Block-Digest": f"sha1:{digest(block)}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }) + block + b"\r\n\r\n"
    member = gzip.compress(record, 6, mtime=0)
    return member if member.endswith(b"\0") else member + EMPTY_MEMBER


def _members(data: memoryview) -> Iterator[bytes]:
    """Decompress an archive member by member, a chunk at a time."""
    at = 0
    while at < len(data):
        unpack, parts = zlib.decompressobj(wbits=31), []
        while not unpack.eof:
            if at >= len(data):
                raise ValueError("the archive ends inside a record")
            chunk = data[at : at + CHUNK]
            parts.append(unpack.decompress(chunk))
            at += len(chunk) - len(unpack.unused_data)
        yield b"".join(parts)


def _fields(head: bytes) -> dict[str, str]:
    pairs = (line.partition(":") for line in head.decode().split("\r\n")[1:])
    return {name.strip().lower(): value.strip() for name, _, value in pairs}


def _page(reference: str | None) -> int | None:
    number = (reference or "")[len("<urn:page:") : -1]
    return int(number) if number else None


def read_records(data: bytes | memoryview) -> Iterator[dict]:
    """Read an archive's records in order, check their framing and digests, and yield what they say."""
    for record in _members(memoryview(data)):
        if not record:
            continue
        head, _, rest = record.partition(b"\r\n\r\n")
        fields = _fields(head)
        length = int(fields["content-length"])
        block = rest[:length]
        if len(block) != length or rest[length:] != b"\r\n\r\n":
            raise ValueError(f"{fields['warc-record-id']}: the record isn't as long as it says")
        http, _, payload = block.partition(b"\r\n\r\n")
        said, revisit = fields["warc-payload-digest"].removeprefix("sha1:"), fields["warc-type"] == "revisit"
        if fields["warc-block-digest"] != f"sha1:{digest(block)}" or not revisit and digest(payload) != said:
            raise ValueError(f"{fields['warc-record-id']}: the digest doesn't match")
        yield {
            "page_id": _page(fields["warc-record-id"]), "url": fields.get("warc-target-uri"), "record_type": fields["warc-type"],
            "refers_to": _page(fields.get("warc-refers-to")), "payload_digest": said,
            "payload_bytes": int(_fields(http)["content-length"]), "payload": None if revisit else payload,
        }


def write_archives(
    pages: DataFrame, path: str, min_bytes: int = 0, records_per_file: int = 5000, date: str = "2020-01-01T00:00:00Z"
) -> None:
    """Write ``pages`` (page_id, url, html) as gzipped WARC files into the folder ``path``.

    Of pages with the same payload of at least ``min_bytes``, the one with the smallest page_id is a
    response and the others revisit it; rows that repeat that page_id are responses too. NULL html is
    the empty payload. A NULL page_id counts as larger than any other. Other columns are ignored.
    """
    rows = pages.select(F.col("page_id").cast("long"), "url", F.coalesce("html", F.lit("")).cast("binary").alias("payload"))
    rows = rows.withColumn("sha", F.sha1("payload"))
    repeated = rows.groupBy("sha").agg(F.min("page_id").alias("first_id"), F.count(F.lit(1)).alias("n")).where("n > 1").drop("n")
    revisit = (F.octet_length("payload") >= min_bytes) & F.col("first_id").isNotNull() & ~F.col("page_id").eqNullSafe(F.col("first_id"))
    told = rows.join(repeated, "sha", "left").withColumn("revisit", F.coalesce(revisit, F.lit(False))).drop("sha")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = [batch[c] for c in ("page_id", "url", "payload", "first_id", "revisit")]
            members = [write_record(*(x.as_py() for x in row), date) for row in zip(*columns)]
            yield pa.RecordBatch.from_arrays([pa.array([m[:-1] for m in members], pa.binary())], ["member"])

    members = told.mapInArrow(run, "member binary").select(F.col("member").cast("string").alias("value"))
    members.write.option("lineSep", "\0").option("compression", "none").option("maxRecordsPerFile", records_per_file).text(path)


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """One row per record of the archives in ``path``; a bad length or digest fails the job."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64()),
                            ("payload_digest", pa.string()), ("payload_bytes", pa.int64()), ("payload", pa.binary())])
        for batch in batches:
            for content in batch["content"]:
                rows = []
                for record in read_records(memoryview(content.as_buffer())):
                    rows.append(record)
                    if len(rows) == 500:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows = []
                yield pa.RecordBatch.from_pylist(rows, schema)

    files = spark.read.schema("path string, modificationTime timestamp, length long, content binary").format("binaryFile").load(path)
    return files.select("content").mapInArrow(
        run, "page_id long, url string, record_type string, refers_to long, payload_digest string, payload_bytes long, payload binary"
    )
