"""WARC archives as seekable Zstandard bundles.

Records are grouped into frames that decompress on their own.  A bundle ends
with the seek table of the Zstandard seekable format, and an index gives each
record's frame and its offset inside the frame, so one record costs one frame
to read.  Bundles are rows of a Parquet table, which every Spark cluster can
write and read on its shared storage.
"""

from __future__ import annotations

import base64
import hashlib
import re
import struct
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from epiweek.llm.common import small_side, written
from epiweek.session import ship_package
from epiweek.sources.tables import read_table

FRAME_BYTES = 1 << 20
BUNDLE_BYTES = 8 << 20
# Pages carry no capture time; archives made from them state this one.
CAPTURED_AT = "1970-01-01T00:00:00Z"

SEEK_TABLE_FRAME, SEEK_TABLE_END = 0x184D2A5E, 0x8F92EAB1
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
BUNDLES = ("bundle string, archive binary, "
           "records array<struct<record_id: long, frame: int, offset: long>>")
RECORDS = "page_id long, url string, payload_bytes long, payload_digest string, record_type string, refers_to long"


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def make_record(page_id: int, url: str | None, payload: bytes, refers_to: int | None) -> bytes:
    """One WARC record.  A revisit keeps the HTTP headers, which state the
    payload's length, and leaves the payload out."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    lines = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
             f"WARC-Record-ID: <urn:page:{page_id}>", f"WARC-Date: {CAPTURED_AT}",
             f"WARC-Payload-Digest: sha1:{payload_digest(payload)}"]
    if url is not None:
        lines.append("WARC-Target-URI: " + re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", url))
    if refers_to is not None:
        lines += [f"WARC-Refers-To: <urn:page:{refers_to}>", f"WARC-Profile: {PROFILE}"]
    lines += ["Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}", "", ""]
    return "\r\n".join(lines).encode() + block + b"\r\n\r\n"


def read_record(frame: bytes, offset: int = 0) -> tuple[dict[str, str], bytes, int]:
    """Headers and block of the record at ``offset``, and where it ends."""
    start = frame.index(b"\r\n\r\n", offset) + 4
    lines = frame[offset:start - 4].decode().split("\r\n")
    headers = dict(line.split(": ", 1) for line in lines[1:])
    end = start + int(headers["Content-Length"])
    return headers, frame[start:end], end + 4


class BundleWriter:
    """Collects records into frames and frames into one bundle."""

    def __init__(self):
        import zstandard

        self.zstd = zstandard.ZstdCompressor(level=3)
        self.frames: list[bytes] = []
        self.sizes: list[tuple[int, int]] = []
        self.records: list[tuple[int, int, int]] = []
        self.open: list[bytes] = []
        self.filled = self.total = 0

    def add(self, record_id: int, record: bytes) -> None:
        if self.open and self.filled + len(record) > FRAME_BYTES:
            self.close_frame()
        self.records.append((record_id, len(self.frames), self.filled))
        self.open.append(record)
        self.filled += len(record)

    def close_frame(self) -> None:
        if self.open:
            data = self.zstd.compress(b"".join(self.open))
            self.frames.append(data)
            self.sizes.append((len(data), self.filled))
            self.total += len(data)
            self.open, self.filled = [], 0

    def finish(self) -> bytes:
        """The bundle: all frames, then the seek table as a skippable frame."""
        self.close_frame()
        table = b"".join(struct.pack("<II", *s) for s in self.sizes)
        table += struct.pack("<IBI", len(self.sizes), 0, SEEK_TABLE_END)
        return b"".join(self.frames) + struct.pack("<II", SEEK_TABLE_FRAME, len(table)) + table


def frame_places(archive: bytes) -> list[tuple[int, int, int]]:
    """Start, compressed size and full size of each frame, by the seek table."""
    count, _, magic = struct.unpack("<IBI", archive[-9:])
    if magic != SEEK_TABLE_END:
        raise ValueError("the archive has no seek table")
    places, start = [], 0
    for size, full in struct.iter_unpack("<II", archive[-9 - 8 * count:-9]):
        places.append((start, size, full))
        start += size
    return places


def read_frame(archive: bytes, place: tuple[int, int, int]) -> bytes:
    import zstandard

    start, size, full = place
    return zstandard.ZstdDecompressor().decompress(archive[start:start + size], max_output_size=full)


def revisits(pages: DataFrame, id_col: str = "page_id", payload_col: str = "html") -> DataFrame:
    """(page_id, refers_to) of the pages whose payload another page with a
    larger id has as well; ``refers_to`` is the largest."""
    digests = pages.select(F.col(id_col).alias("page_id"), F.sha1(F.coalesce(payload_col, F.lit("")).cast("binary")).alias("digest"))
    shared = (digests.groupBy("digest").agg(F.max("page_id").alias("refers_to"), F.min("page_id").alias("least"))
              .where("refers_to > least").select("digest", "refers_to"))
    return digests.join(small_side(shared), "digest").where("page_id < refers_to").select("page_id", "refers_to").distinct()


def archive_pages(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", payload_col: str = "html") -> DataFrame:
    """Bundles with a WARC record for every row; a null payload is empty, and
    rows without an id are left out, as a record cannot be named without one.

    Repeated payloads are stored once, in the record with the largest id,
    which the others revisit.
    """
    rows = pages.select(F.col(id_col).cast("long").alias("page_id"), F.col(url_col).alias("url"),
                        F.coalesce(payload_col, F.lit("")).cast("binary").alias("payload"))
    rows = rows.where("page_id IS NOT NULL").join(small_side(revisits(pages, id_col, payload_col)), "page_id", "left")
    schema = pa.schema([("bundle", pa.string()), ("archive", pa.binary()), ("records", pa.list_(pa.struct(
        [("record_id", pa.int64()), ("frame", pa.int32()), ("offset", pa.int64())])))])

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, done, writer = TaskContext.get().partitionId(), 0, BundleWriter()

        def bundle():
            archive = writer.finish()
            records = [dict(zip(("record_id", "frame", "offset"), r, strict=True)) for r in writer.records]
            return pa.RecordBatch.from_pylist([{"bundle": f"{part:06d}-{done:06d}", "archive": archive, "records": records}], schema)

        for batch in batches:
            columns = [batch.column(c) for c in ("page_id", "url", "payload", "refers_to")]
            for i in range(batch.num_rows):
                page_id, url, payload, target = (c[i].as_py() for c in columns)
                writer.add(page_id, make_record(page_id, url, payload, target))
                if writer.total >= BUNDLE_BYTES:
                    yield bundle()
                    done, writer = done + 1, BundleWriter()
        if writer.records:
            yield bundle()

    return rows.mapInArrow(pack, BUNDLES)


def read_archives(bundles: DataFrame) -> DataFrame:
    """One row per record of the bundles, read frame by frame.  The payload
    of every response is checked against its digest."""
    names = [c.split()[0] for c in RECORDS.split(", ")]
    schema = pa.schema([(n, pa.string() if n in ("url", "payload_digest", "record_type") else pa.int64()) for n in names])
    number = lambda urn: int(urn.strip("<>").rpartition(":")[2])

    def parse(frame: bytes) -> Iterator[dict]:
        at = 0
        while at < len(frame):
            headers, block, at = read_record(frame, at)
            http, _, payload = block.partition(b"\r\n\r\n")
            size = int(re.search(rb"Content-Length: (\d+)", http)[1])
            digest = headers["WARC-Payload-Digest"].removeprefix("sha1:")
            if headers["WARC-Type"] == "response" and (len(payload) != size or payload_digest(payload) != digest):
                raise ValueError(f"record {headers['WARC-Record-ID']} is damaged")
            target = headers.get("WARC-Refers-To")
            yield dict(zip(names, (number(headers["WARC-Record-ID"]), headers.get("WARC-Target-URI"), size, digest,
                                   headers["WARC-Type"], target and number(target)), strict=True))

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for archive in batch.column("archive"):
                data = archive.as_py()
                for place in frame_places(data):
                    yield pa.RecordBatch.from_pylist(list(parse(read_frame(data, place))), schema)

    return bundles.select("archive").mapInArrow(unpack, RECORDS)


def page_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive all pages, then list the records that the archives hold."""
    ship_package(spark)
    bundles = written(archive_pages(read_table(spark, tables_dir, "pages")), "web-archives")
    return read_archives(bundles).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url")
