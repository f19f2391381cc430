"""Web archives as seekable Zstandard bundles.

Records are WARC 1.1. A bundle packs them into independent Zstandard frames and ends with
a seek table in a skippable frame (the public seekable format), so ordinary tools can
decompress the whole file and a reader can fetch one frame. The index maps every record
to its file, its frame and its offset in the decompressed frame.

Payloads that occur more than once are stored once: the page with the smallest ID is a
`response`, the others are `revisit` records that refer to it.

Bundles are written by the tasks to `folder`, which must be storage that all executors
share: a mounted folder, HDFS, S3 (`s3a://` as well), Google or Azure storage. Credentials for
object stores come from the executors' environment, as their own tools read them. A task that
runs again writes new files; the index names those that count.
"""

from __future__ import annotations

import hashlib
import struct
import uuid
from base64 import b32encode
from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from handover.llm.arrow import slices
from handover.operators.skew import WEIGHT, salted_join
from handover.sources.storage import cut_lineage

FRAME_BYTES = 1 << 20
BUNDLE_BYTES = 256 << 20
SKIPPABLE, SEEKABLE = 0x184D2A5E, 0x8F92EAB1  # magic numbers of the seek table
REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
DATE = "2021-01-01T00:00:00Z"
INDEX = "page_id long, file string, frame_offset long, frame_bytes long, record_offset long, record_bytes long"
RECORD = "page_id long, url string, record_type string, refers_to long, payload_digest string, payload_bytes long, payload binary"


def open_store(file: str) -> tuple[fs.FileSystem, str]:
    """The file system of a URI or path that Spark can read, and the path in it."""
    return fs.FileSystem.from_uri(store_uri(file))


def store_uri(file: str) -> str:
    """The same place with the scheme for S3 that Arrow knows; Spark has names of its own."""
    scheme, mark, rest = file.partition("://")
    return ("s3" if scheme in ("s3a", "s3n") else scheme) + mark + rest


def record_uri(page_id: int | None) -> str:
    return f"<urn:x-page:{'' if page_id is None else page_id}>"


def page_of(uri: str) -> int | None:
    number = uri.rpartition(":")[2].rstrip(">")
    return int(number) if number else None


def payload_digest(payload: bytes) -> str:
    return b32encode(hashlib.sha1(payload).digest()).decode()


def warc_record(page_id: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None) -> bytes:
    """One record. A revisit keeps the HTTP header, with the payload's length, only."""
    block = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    head = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": record_uri(page_id),
        "WARC-Date": DATE,
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Content-Type": "application/http; msgtype=response",
    }
    if url is not None:
        head["WARC-Target-URI"] = url.replace("%", "%25").replace("\r", "%0D").replace("\n", "%0A")
    if refers_to is None:
        block += payload
    else:
        head |= {"WARC-Refers-To": record_uri(refers_to), "WARC-Profile": REVISIT}
    head["Content-Length"] = str(len(block))
    return ("WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in head.items()) + "\r\n").encode() + block + b"\r\n\r\n"


def _fields(head: bytes) -> dict[str, str]:
    return dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:] if line)


def read_records(data: bytes, at: int = 0, end: int | None = None) -> Iterator[dict]:
    """The records of one decompressed frame, or those from `at` to `end` of it. Fails if a
    payload does not have the length and the digest that its headers state."""
    end = len(data) if end is None else end
    while at < end:
        body = data.index(b"\r\n\r\n", at) + 4
        head = _fields(data[at:body])
        stop = body + int(head["Content-Length"])
        start = data.index(b"\r\n\r\n", body) + 4
        revisit = head["WARC-Type"] == "revisit"
        url = head.get("WARC-Target-URI")
        digest = head["WARC-Payload-Digest"].removeprefix("sha1:")
        size = int(_fields(data[body:start])["Content-Length"])
        payload = None if revisit else data[start:stop]
        if payload is not None and (len(payload) != size or payload_digest(payload) != digest):
            raise ValueError(f"the payload of {head['WARC-Record-ID']} differs from its headers")
        yield {
            "page_id": page_of(head["WARC-Record-ID"]),
            "url": url and url.replace("%0A", "\n").replace("%0D", "\r").replace("%25", "%"),
            "record_type": head["WARC-Type"],
            "refers_to": page_of(head["WARC-Refers-To"]) if revisit else None,
            "payload_digest": digest,
            "payload_bytes": size,
            "payload": payload,
        }
        at = stop + 4


def seek_table(frames: list[tuple[int, int]]) -> bytes:
    """The skippable frame that lists (compressed, decompressed) sizes."""
    entries = b"".join(struct.pack("<II", *f) for f in frames) + struct.pack("<IBI", len(frames), 0, SEEKABLE)
    return struct.pack("<II", SKIPPABLE, len(entries)) + entries


def frame_offsets(source: pa.NativeFile) -> list[tuple[int, int]]:
    """(offset, compressed size) of every frame, read from the end of a bundle."""
    size = source.size()
    source.seek(size - 9)
    count, _, magic = struct.unpack("<IBI", source.read(9))
    if magic != SEEKABLE:
        raise ValueError("the file has no seek table")
    source.seek(size - 9 - 8 * count)
    found, at = [], 0
    for compressed, _ in struct.iter_unpack("<II", source.read(8 * count)):
        found.append((at, compressed))
        at += compressed
    return found


class _Bundle:
    """A bundle being written; `close` adds the seek table."""

    def __init__(self, folder: str):
        self.file = f"{folder}/{uuid.uuid4().hex}.warc.zst"
        store, path = open_store(self.file)
        store.create_dir(path.rpartition("/")[0], recursive=True)
        self.out = store.open_output_stream(path, compression=None)  # the name would compress it again
        self.packer = zstandard.ZstdCompressor(level=3)
        self.frames: list[tuple[int, int]] = []
        self.at = 0

    def add_frame(self, records: list[tuple[int | None, bytes]]) -> Iterator[tuple]:
        data = b"".join(r for _, r in records)
        packed = self.packer.compress(data)
        self.out.write(packed)
        self.frames.append((len(packed), len(data)))
        offset = 0
        for page_id, record in records:
            yield page_id, self.file, self.at, len(packed), offset, len(record)
            offset += len(record)
        self.at += len(packed)

    def close(self) -> None:
        self.out.write(seek_table(self.frames))
        self.out.close()


def _as_batch(rows: list, schema: str) -> pa.RecordBatch:
    kinds = {"long": pa.int64(), "string": pa.string(), "binary": pa.binary()}
    fields = [f.split() for f in schema.split(", ")]
    columns = zip(*rows) if rows else [[]] * len(fields)
    return pa.RecordBatch.from_arrays([pa.array(c, kinds[k]) for c, (_, k) in zip(columns, fields)], [n for n, _ in fields])


def write_archives(pages: DataFrame, folder: str, least_revisit_bytes: int = 0) -> DataFrame:
    """Write a record for every row of `pages` (page_id, url, html) and return the index.

    A null html is an empty payload. Equal payloads of at least `least_revisit_bytes` are
    stored once. Page IDs must be unique, since revisits refer to them."""
    html = F.coalesce(F.col("html"), F.lit(""))
    rows = pages.select(F.col("page_id").cast("long").alias("page_id"), "url", html.alias("html"), F.sha1(html.cast("binary")).alias("digest"))
    repeated = (
        rows.where(F.octet_length("html") >= least_revisit_bytes)
        .groupBy("digest")
        .agg(F.min("page_id").alias("first"), F.count(F.lit(1)).alias(WEIGHT))
        .where(F.col(WEIGHT) > 1)
    )
    linked = salted_join(rows, repeated.drop(WEIGHT), ["digest"], "left", repeated.select("digest", WEIGHT))
    linked = linked.select("page_id", "url", "html", "digest", F.when(F.col("first") != F.col("page_id"), F.col("first")).alias("first"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bundle, pending, size = None, [], 0
        for piece in slices(batches):
            index: list[tuple] = []
            for page_id, url, text, digest, first in zip(*(c.to_pylist() for c in piece.columns)):
                bundle = bundle or _Bundle(folder)
                record = warc_record(page_id, url, text.encode(), b32encode(bytes.fromhex(digest)).decode(), first)
                pending.append((page_id, record))
                size += len(record)
                if size >= FRAME_BYTES:
                    index += bundle.add_frame(pending)
                    pending, size = [], 0
                    if bundle.at >= BUNDLE_BYTES:
                        bundle.close()
                        bundle = None
            yield _as_batch(index, INDEX)
        if bundle:
            index = list(bundle.add_frame(pending)) if pending else []
            bundle.close()
            yield _as_batch(index, INDEX)

    return cut_lineage(linked.mapInArrow(write, INDEX), pages.sparkSession, "archive-index")


def read_archives(index: DataFrame) -> DataFrame:
    """Every record of the bundles that the index names, found through their seek tables."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file in batch.column(0).to_pylist():
                store, path = open_store(file)
                with store.open_input_file(path) as source:
                    for offset, size in frame_offsets(source):
                        source.seek(offset)
                        data = zstandard.ZstdDecompressor().decompress(source.read(size))
                        yield _as_batch([tuple(r.values()) for r in read_records(data)], RECORD)

    files = index.select("file").distinct()
    return files.repartition("file").mapInArrow(read, RECORD)


def fetch_records(index: DataFrame) -> DataFrame:
    """Only the records of the given index rows, each read from its own frame."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                store, path = open_store(row["file"])
                with store.open_input_file(path) as source:
                    source.seek(row["frame_offset"])
                    data = zstandard.ZstdDecompressor().decompress(source.read(row["frame_bytes"]))
                found = read_records(data, row["record_offset"], row["record_offset"] + row["record_bytes"])
                yield _as_batch([tuple(r.values()) for r in found], RECORD)

    return index.mapInArrow(read, RECORD)
