"""WARC archives as seekable Zstandard bundles: writing, indexing and reading back.

A bundle is one file of WARC records. Records are grouped into frames that decompress
independently, and the file ends with a seek table in the public seekable format, so a
plain ``zstd -d`` restores the whole WARC file while a reader that wants one record
fetches one frame. The index maps each record to its bundle, frame and place in it.
"""

from __future__ import annotations

import hashlib
import struct
import uuid
from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.scratch import Scratch
from tessera.session import ship_package

#: Equal payloads of at least so many bytes are stored once.
REVISIT_BYTES = 1000
#: Uncompressed bytes after which a frame is closed, and compressed bytes that end a bundle.
FRAME_BYTES, BUNDLE_BYTES = 256 << 10, 128 << 20
#: Crawl date written into the records when the pages have none of their own.
RECORD_DATE = "2000-01-01T00:00:00Z"

_SKIPPABLE, _SEEKABLE = 0x184D2A5E, 0x8F92EAB1
_RECORD = "struct<record_id:string,start:bigint,length:bigint>"
_INDEX = f"bundle string, frame int, records array<{_RECORD}>"
_READ = ("record_id string, url string, record_type string, refers_to string, payload_digest string, "
         "payload_bytes bigint, payload binary")


def _record(page: dict, date: str) -> bytes:
    """One WARC record; a revisit carries the HTTP header but not the payload."""
    payload = (page["html"] or "").encode()
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    revisit = page["refers_to"] is not None
    block = http if revisit else http + payload
    url = (page["url"] or "").replace("\r", "%0D").replace("\n", "%0A")
    head = ["WARC/1.1", f"WARC-Type: {'revisit' if revisit else 'response'}",
            f"WARC-Record-ID: <urn:page:{page['page_id']}>", f"WARC-Date: {date}", f"WARC-Target-URI: {url}",
            f"WARC-Payload-Digest: sha1:{page['digest']}"]
    if revisit:
        head += [f"WARC-Refers-To: <urn:page:{page['refers_to']}>",
                 "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    head += ["Content-Type: application/http;msgtype=response", f"Content-Length: {len(block)}"]
    return "\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def parse_record(record: bytes) -> dict:
    """Fields of one record; the digest of a stored payload is taken from its bytes."""
    head, _, block = record.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    block = block[:int(fields["Content-Length"])]
    http, _, payload = block.partition(b"\r\n\r\n")
    revisit = fields["WARC-Type"] == "revisit"
    length = int(http.decode().rpartition("Content-Length: ")[2])
    name = lambda key: fields[key].removeprefix("<urn:page:").removesuffix(">") if key in fields else None
    return {"record_id": name("WARC-Record-ID"), "url": fields["WARC-Target-URI"], "record_type": fields["WARC-Type"],
            "refers_to": name("WARC-Refers-To"), "payload_bytes": length if revisit else len(payload),
            "payload_digest": fields["WARC-Payload-Digest"].removeprefix("sha1:") if revisit
            else hashlib.sha1(payload).hexdigest(), "payload": None if revisit else payload}


class _Bundle:
    """Writes one seekable file frame by frame."""

    def __init__(self, folder: str):
        self.path = f"{folder}/bundle-{uuid.uuid4().hex}.warc.zst"
        store, path = fs.FileSystem.from_uri(self.path)
        store.create_dir(path.rpartition("/")[0], recursive=True)
        self.out = store.open_output_stream(path, compression=None)
        self.sizes: list[tuple[int, int]] = []
        self.written = 0

    def add_frame(self, data: bytes) -> int:
        packed = zstandard.ZstdCompressor(level=3).compress(data)
        self.out.write(packed)
        self.sizes.append((len(packed), len(data)))
        self.written += len(packed)
        return len(self.sizes) - 1

    def close(self) -> None:
        table = b"".join(struct.pack("<II", *x) for x in self.sizes)
        footer = struct.pack("<IBI", len(self.sizes), 0, _SEEKABLE)
        self.out.write(struct.pack("<II", _SKIPPABLE, len(table) + len(footer)) + table + footer)
        self.out.close()


class BundleReader:
    """Random access to the frames of a bundle through its seek table."""

    def __init__(self, path: str):
        store, path = fs.FileSystem.from_uri(path)
        self.file = store.open_input_file(path)
        size = self.file.size()
        frames, _, magic = struct.unpack("<IBI", self.file.read_at(9, size - 9))
        if magic != _SEEKABLE:
            raise ValueError(f"{path} has no seek table")
        table = self.file.read_at(8 * frames, size - 9 - 8 * frames)
        self.frames, at = [], 0
        for packed, _ in struct.iter_unpack("<II", table):
            self.frames.append((at, packed))
            at += packed

    def frame(self, number: int) -> bytes:
        at, packed = self.frames[number]
        return zstandard.ZstdDecompressor().decompressobj().decompress(self.file.read_at(packed, at))


def _write(folder: str, date: str):
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bundle, data, records = None, bytearray(), []

        def frame() -> pa.RecordBatch:
            row = {"bundle": bundle.path, "frame": bundle.add_frame(bytes(data)), "records": list(records)}
            data.clear()
            records.clear()
            return pa.RecordBatch.from_pylist([row], pa.schema([
                ("bundle", pa.string()), ("frame", pa.int32()), ("records", pa.list_(pa.struct([
                    ("record_id", pa.string()), ("start", pa.int64()), ("length", pa.int64())])))]))

        for batch in batches:
            for at in range(batch.num_rows):
                page = {name: batch.column(name)[at].as_py() for name in batch.schema.names}
                record = _record(page, date)
                bundle = bundle or _Bundle(folder)
                records.append({"record_id": str(page["page_id"]), "start": len(data), "length": len(record)})
                data += record
                if len(data) >= FRAME_BYTES:
                    yield frame()
                    if bundle.written >= BUNDLE_BYTES:
                        bundle.close()
                        bundle = None
        if bundle:
            if records:
                yield frame()
            bundle.close()
    return write


def write_archives(pages: DataFrame, folder: str, date: str = RECORD_DATE) -> DataFrame:
    """Write one WARC record per page into bundles under ``folder`` and return their index.

    ``pages`` needs page_id, url and html; other columns are ignored and a null html is an
    empty payload. Of pages with equal payloads of at least ``REVISIT_BYTES`` bytes the one
    with the largest page_id keeps the payload and the others refer to it. ``folder`` must
    be shared storage. The index has one row per frame (bundle, frame, records) and is
    saved once all bundles are complete: a task that is repeated after a loss writes
    bundles of its own, and those of the lost attempt are never referred to.
    """
    scratch = Scratch(pages.sparkSession)
    payload = F.coalesce("html", F.lit(""))
    known = pages.select("page_id", "url", "html", F.sha1(payload).alias("digest"))
    copies = pages.select("page_id", F.sha1(payload).alias("digest")) \
        .where(F.octet_length(payload) >= REVISIT_BYTES).groupBy("digest") \
        .agg(F.max("page_id").alias("latest"), F.count("*").alias("n")).where("n > 1").drop("n")
    pages = known.join(copies, "digest", "left").select(
        "page_id", "url", "html", "digest", F.expr("if(page_id < latest, latest, null)").alias("refers_to"))
    return scratch.result(pages.mapInArrow(_write(folder, date), _INDEX))


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    path, bundle = None, None
    for batch in batches:
        for row in batch.to_pylist():
            if row["bundle"] != path:
                path, bundle = row["bundle"], BundleReader(row["bundle"])
            data = bundle.frame(row["frame"])
            found = [parse_record(data[r["start"]:r["start"] + r["length"]]) for r in row["records"]]
            yield pa.RecordBatch.from_pylist(found, pa.schema([
                *((name, pa.string()) for name in ("record_id", "url", "record_type", "refers_to", "payload_digest")),
                ("payload_bytes", pa.int64()), ("payload", pa.binary())]))


def read_archives(index: DataFrame) -> DataFrame:
    """Read the records of an index, or of any part of it, frame by frame.

    Returns record_id, url, record_type (response or revisit), refers_to, payload_digest
    (SHA-1 in hex), payload_bytes and payload, which is null for revisits.
    """
    ship_package(index.sparkSession)
    return index.select("bundle", "frame", "records").mapInArrow(_read, _READ)
