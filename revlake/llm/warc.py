"""Write web pages as WARC archives, one gzip member per record, and read them back.

Spark's text writer first lays the records down as ordinary gzip files, each a
single stream.  The normaliser inflates such a file once, from start to end,
and rewrites every record as a gzip member of its own, so a reader can start
at any record.  Each member's header carries the record's id and the member's
length; the sidecar index of offsets is made by hopping from header to header.

All files go through Spark's own readers and writers: they work on any store,
and a lost task leaves nothing half written.  The text writer ends every row
with a separator, which here is the zero byte that a gzip member ends with.

Of pages with equal payloads the one with the smallest page_id is a response
and the others revisit it.  A null html is an empty payload; null ids and urls
are left out of the record.
"""

from __future__ import annotations

import base64
import hashlib
import re
import struct
import zlib
from collections.abc import Iterator
from datetime import datetime, timezone

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

RECORDS_PER_FILE = 2000
ROWS_AT_ONCE = 200
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORD_ID = "<urn:page:{}>"
#: A gzip header with an extra field (of 12 bytes, holding "sl" and two lengths) and a name.
HEADER = struct.Struct("<4sIBBH2sHII")
EMPTY_MEMBER = bytes.fromhex("1f8b08000000000002ff03000000000000000000")


def digest_of(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """One WARC record; a revisit has the HTTP headers but not the payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http + (payload if refers_to is None else b"")
    fields = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": RECORD_ID.format("" if page_id is None else page_id),
        "WARC-Date": date,
        "WARC-Target-URI": url and re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", url),
        "WARC-Payload-Digest": f"sha1:{digest_of(payload)}",
        "WARC-Refers-To": None if refers_to is None else RECORD_ID.format(refers_to),
        "WARC-Profile": None if refers_to is None else PROFILE,
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    head = "".join(f"{k}: {v}\r\n" for k, v in fields.items() if v is not None)
    return f"WARC/1.1\r\n{head}\r\n".encode() + block + b"\r\n\r\n"


def fields_of(head: bytes) -> dict[str, str]:
    lines = head.decode("utf-8", "replace").split("\r\n")[1:]
    return {k.lower(): v for k, _, v in (line.partition(": ") for line in lines)}


def split_records(pieces: Iterator[bytes]) -> Iterator[bytes]:
    """Cut a stream of WARC records into single ones."""
    held, need = bytearray(), 0
    for piece in pieces:
        held += piece
        while True:
            if not need and (end := held.find(b"\r\n\r\n")) >= 0:
                need = end + 8 + int(fields_of(bytes(held[:end]))["content-length"])
            if not need or len(held) < need:
                break
            yield bytes(held[:need])
            del held[:need]
            need = 0
    if held:
        raise ValueError(f"the archive ends within a record, {len(held)} bytes after the last whole one")


def inflate(content: bytes) -> Iterator[bytes]:
    """The bytes of a gzip file in pieces, over all its members."""
    while content:
        stream, at = zlib.decompressobj(31), 0
        while not stream.eof and at < len(content):
            yield stream.decompress(content[at : at + 65536])
            at += 65536
        if not stream.eof:
            raise ValueError("the gzip file is cut off")
        content = stream.unused_data + content[at:]


def member(content: bytes) -> bytes:
    """A record as one gzip member that ends with a zero byte and says how long it is."""
    name = fields_of(content[: content.index(b"\r\n\r\n")])["warc-record-id"].encode() + b"\0"
    packer = zlib.compressobj(6, zlib.DEFLATED, -15)
    body = packer.compress(content) + packer.flush() + struct.pack("<II", zlib.crc32(content), len(content) & 0xFFFFFFFF)
    body += EMPTY_MEMBER if body[-1] else b""  # only a record of 16 MB or more can end otherwise
    size = HEADER.size + len(name) + len(body)
    return HEADER.pack(b"\x1f\x8b\x08\x0c", 0, 2, 255, 12, b"sl", 8, size, len(content) & 0xFFFFFFFF) + name + body


def members(content: bytes) -> Iterator[tuple[int, int, str]]:
    """Offset, length and record id of each member of a normalised archive, without inflating it."""
    at = 0
    while at < len(content):
        size = HEADER.unpack_from(content, at)[7]
        name = at + HEADER.size
        yield at, size, content[name : content.index(b"\0", name)].decode()
        at += size


def _files(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(path).select("path", "content")


def with_revisits(pages: DataFrame, least_bytes: int = 0) -> DataFrame:
    """Add refers_to: of pages with equal html of at least ``least_bytes``, the smallest other page_id."""
    html = F.coalesce(F.col("html").cast("string"), F.lit(""))
    own = pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"), html.alias("html")).withColumn("sha", F.sha1("html"))
    copies = own.where(F.octet_length("html") >= least_bytes).groupBy("sha").agg(F.min("page_id").alias("first"), F.count("sha").alias("n"))
    other = F.when((F.col("first") < F.col("page_id")) | F.col("page_id").isNull(), F.col("first"))
    return own.join(copies.where("n > 1"), "sha", "left").select("page_id", "url", "html", other.alias("refers_to"))


def write_archives(pages: DataFrame, path: str) -> None:
    """Write ``pages`` (page_id, url, html) under ``path``: whole-stream files in ``raw``, then ``archive`` and ``index``."""
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    spark = pages.sparkSession

    def records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = zip(*(batch.column(c) for c in ("page_id", "url", "html", "refers_to")))
            texts = [record(i.as_py(), u.as_py(), h.as_py().encode(), r.as_py(), date)[:-1].decode() for i, u, h, r in rows]
            yield pa.RecordBatch.from_arrays([pa.array(texts, pa.string())], ["value"])

    # the raw files are read once, by the normaliser, so packing them tightly isn't worth the time
    raw = with_revisits(pages).mapInArrow(records, "value string").write.option("lineSep", "\n").option("zlib.compress.level", "BEST_SPEED")
    raw.option("maxRecordsPerFile", RECORDS_PER_FILE).option("compression", "gzip").text(f"{path}/raw")

    def normalise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packed: list[bytes] = []
        for batch in batches:
            for content in batch.column(0):
                for whole in split_records(inflate(content.as_py())):
                    packed.append(member(whole)[:-1])  # the writer adds the last zero byte
                    if len(packed) >= ROWS_AT_ONCE:
                        yield pa.RecordBatch.from_arrays([pa.array(packed, pa.binary())], ["value"])
                        packed = []
        yield pa.RecordBatch.from_arrays([pa.array(packed, pa.binary())], ["value"])

    archive = _files(spark, f"{path}/raw").select("content").mapInArrow(normalise, "value binary")
    archive.select(F.col("value").cast("string")).write.option("lineSep", "\0").text(f"{path}/archive")

    def hop(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file, content in zip(*batch.columns):
                rows = [(file.as_py(), *m) for m in members(content.as_py())]
                yield pa.RecordBatch.from_pylist([dict(zip(("file", "offset", "length", "record_id"), r)) for r in rows], INDEX)

    index = _files(spark, f"{path}/archive").mapInArrow(hop, "file string, offset long, length long, record_id string")
    index.write.parquet(f"{path}/index")


INDEX = pa.schema({"file": pa.string(), "offset": pa.int64(), "length": pa.int64(), "record_id": pa.string()})
RECORD = pa.schema(
    {
        "page_id": pa.int64(),
        "url": pa.string(),
        "payload": pa.binary(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "record_type": pa.string(),
        "refers_to": pa.int64(),
    }
)


def parse(content: bytes) -> dict:
    """The page of one record.  A revisit's payload is null; a response's digest is that of the bytes found."""
    end = content.index(b"\r\n\r\n")
    fields = fields_of(content[:end])
    http, _, payload = content[end + 4 : -4].partition(b"\r\n\r\n")
    number = lambda name: int(found) if (found := fields.get(name, "")[len("<urn:page:") : -1]) else None
    response = fields["warc-type"] == "response"
    return {
        "page_id": number("warc-record-id"),
        "url": fields.get("warc-target-uri"),
        "payload": payload if response else None,
        "payload_bytes": len(payload) if response else int(fields_of(http)["content-length"]),
        "payload_digest": digest_of(payload) if response else fields["warc-payload-digest"].removeprefix("sha1:"),
        "record_type": fields["warc-type"],
        "refers_to": number("warc-refers-to"),
    }


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """The pages in the archives that ``write_archives`` wrote under ``path``, each record inflated by itself."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column(0):
                content, rows = content.as_py(), []
                for offset, length, _ in members(content):
                    rows.append(parse(b"".join(inflate(content[offset : offset + length]))))
                    if len(rows) >= ROWS_AT_ONCE:
                        yield pa.RecordBatch.from_pylist(rows, RECORD)
                        rows = []
                yield pa.RecordBatch.from_pylist(rows, RECORD)

    schema = "page_id long, url string, payload binary, payload_bytes long, payload_digest string, record_type string, refers_to long"
    return _files(spark, f"{path}/archive").select("content").mapInArrow(read, schema)
