"""WARC archives in seekable Zstandard files, with an index for reading single records.

Records are grouped into independent frames.  Each file ends in a skippable frame with a seek table (the
sizes of all frames), so plain Zstandard tools read the file and a reader can go to one frame.  The index
maps every record to its file, frame and place in the unpacked frame; the seek table says where that frame lies.
"""

from __future__ import annotations

import re
import struct
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime

import pandas as pd
import zstandard
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nutriframe.session import dimension, materialize, work_folder

_SKIPPABLE, _SEEKABLE = 0x184D2A5E, 0x8F92EAB1
_HTTP = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_CONTROL = re.compile(r"[\x00-\x20\x7f]")
INDEX_SCHEMA = "page_id bigint, record_type string, file string, frame bigint, frame_bytes bigint, record_at bigint, record_bytes bigint"
RECORD_SCHEMA = "page_id bigint, url string, record_type string, refers_to bigint, payload_digest string, payload_bytes bigint, payload binary"


def shared_uri(spark: SparkSession, folder: str) -> str:
    """The folder as a full URI, so that tasks on other machines resolve it as Spark does."""
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()).makeQualified(path).toString()


def _record(page_id: int | None, url: str | None, kind: str, refers_to: int | None, digest: str, size: int, payload: bytes, date: str) -> bytes:
    block = _HTTP + payload
    head = [
        "WARC/1.1", f"WARC-Type: {kind}", f"WARC-Record-ID: <urn:page:{'' if page_id is None else page_id}>", f"WARC-Date: {date}",
        f"WARC-Payload-Digest: sha1:{digest}", f"X-Payload-Length: {size}", "Content-Type: application/http;msgtype=response", f"Content-Length: {len(block)}",
    ]
    if url is not None:
        head.append("WARC-Target-URI: " + _CONTROL.sub(lambda m: f"%{ord(m[0]):02X}", url))
    if refers_to is not None:
        head += [f"WARC-Refers-To: <urn:page:{refers_to}>", f"WARC-Profile: {_REVISIT_PROFILE}"]
    return "\r\n".join(head).encode("utf-8", "replace") + b"\r\n\r\n" + block + b"\r\n\r\n"


class SeekableWriter:
    """Writes frames of about ``frame_bytes`` and, when closed, the seek table."""

    def __init__(self, stream, frame_bytes: int):
        self.stream, self.frame_bytes = stream, frame_bytes
        self.packer = zstandard.ZstdCompressor(level=3)
        self.sizes: list[tuple[int, int]] = []
        self.at, self.buffer = 0, bytearray()

    def add(self, record: bytes) -> tuple[int, int]:
        """Queue a record; returns its frame's number and its place in the unpacked frame."""
        place = len(self.sizes), len(self.buffer)
        self.buffer += record
        return place

    def flush(self) -> int:
        """Write the queued records as one frame; returns its size in the file."""
        packed = self.packer.compress(bytes(self.buffer))
        self.stream.write(packed)
        self.sizes.append((len(packed), len(self.buffer)))
        self.buffer.clear()
        self.at += len(packed)
        return len(packed)

    def close(self) -> None:
        table = b"".join(struct.pack("<II", *s) for s in self.sizes) + struct.pack("<IBI", len(self.sizes), 0, _SEEKABLE)
        self.stream.write(struct.pack("<II", _SKIPPABLE, len(table)) + table)
        self.stream.close()


def read_seek_table(stream) -> list[tuple[int, int, int]]:
    """(offset, packed size, unpacked size) of every frame, from the end of a seekable file."""
    end = stream.size()
    stream.seek(end - 9)
    count, _, magic = struct.unpack("<IBI", stream.read(9))
    if magic != _SEEKABLE:
        raise ValueError("the file has no seek table")
    stream.seek(end - 9 - 8 * count)
    sizes, out, at = stream.read(8 * count), [], 0
    for packed, plain in struct.iter_unpack("<II", sizes):
        out.append((at, packed, plain))
        at += packed
    return out


def with_revisits(pages: DataFrame, least_bytes: int = 1000) -> DataFrame:
    """Payload, size, SHA-1 and record type of every page.

    Of pages with equal payloads of at least ``least_bytes``, the one with the largest page_id is the
    response and the others revisit it.  Rows that repeat that page_id are responses too, as are all
    rows without a page_id.  A null html is an empty payload.
    """
    payload = F.encode(F.coalesce("html", F.lit("")), "utf-8")
    rows = pages.select("page_id", "url", payload.alias("payload"))
    rows = rows.withColumns({"payload_digest": F.sha1("payload"), "payload_bytes": F.octet_length("payload").cast("bigint")})
    large = rows.where((F.col("payload_bytes") >= least_bytes) & F.col("page_id").isNotNull())
    copied = large.groupBy("payload_digest").agg(F.max("page_id").alias("original"), F.count("*").alias("n")).where("n > 1").drop("n")
    joined = rows.join(dimension(materialize(copied, "copied_payloads"), 1_000_000), "payload_digest", "left")
    refers = F.when((F.col("payload_bytes") >= least_bytes) & (F.col("page_id") != F.col("original")), F.col("original"))
    kind = F.when(refers.isNotNull(), "revisit").otherwise("response")
    return joined.select("page_id", "url", "payload", "payload_digest", "payload_bytes", kind.alias("record_type"), refers.alias("refers_to"))


def write_archives(pages: DataFrame, folder: str | None = None, frame_bytes: int = 1 << 20, file_bytes: int = 1 << 28) -> DataFrame:
    """Write one record per row of ``pages`` (page_id, url, html) and return the index.

    Each task writes its own files to the shared ``folder``; a repeated task writes new ones, and only the
    files of the task that counted are in the index, which is itself written before it is returned.
    """
    spark = pages.sparkSession
    target = shared_uri(spark, folder or work_folder(spark, "warc"))
    date = datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    names = [c.split()[0] for c in INDEX_SCHEMA.split(", ")]

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, root = fs.FileSystem.from_uri(target)
        store.create_dir(root, recursive=True)
        writer, name, waiting = None, "", []

        def flush() -> pd.DataFrame:
            size = writer.flush()
            rows = [(p, k, f"{target}/{name}", f, size, o, n) for p, k, f, o, n in waiting]
            waiting.clear()
            return pd.DataFrame(rows, columns=names).astype({"page_id": "Int64"})

        for batch in batches:
            batch = batch.astype({"page_id": "Int64", "refers_to": "Int64"}).astype(object)
            batch = batch.where(batch.notna(), None)
            for page_id, url, payload, digest, size, kind, refers in batch.itertuples(index=False):
                if writer is None:
                    name = f"part-{TaskContext.get().partitionId():05d}-{uuid.uuid4().hex[:12]}.warc.zst"
                    writer = SeekableWriter(store.open_output_stream(f"{root}/{name}", compression=None), frame_bytes)
                record = _record(page_id, url, kind, refers, digest, size, b"" if kind == "revisit" else payload, date)
                waiting.append((page_id, kind, *writer.add(record), len(record)))
                if len(writer.buffer) >= frame_bytes:
                    yield flush()
                    if writer.at >= file_bytes:
                        writer.close()
                        writer = None
        if writer is not None:
            if waiting:
                yield flush()
            writer.close()

    return materialize(with_revisits(pages).mapInPandas(write, INDEX_SCHEMA), "warc_index")


def _parse(record: bytes) -> tuple:
    head, _, rest = record.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode("utf-8").split("\r\n")[1:])
    number = lambda name: int(n) if (n := fields.get(name, "").removeprefix("<urn:page:").removesuffix(">")) else None
    payload = rest[: int(fields["Content-Length"])].partition(b"\r\n\r\n")[2]
    kind = fields["WARC-Type"]
    return (
        number("WARC-Record-ID"), fields.get("WARC-Target-URI"), kind, number("WARC-Refers-To"),
        fields["WARC-Payload-Digest"].removeprefix("sha1:"), int(fields["X-Payload-Length"]), None if kind == "revisit" else payload,
    )


def read_records(index: DataFrame, task_bytes: int = 1 << 23) -> DataFrame:
    """Read the records that ``index`` lists (all or a selection) from their frames.

    Frames are dealt out in order, about ``task_bytes`` of packed bytes to a task.  Each is found by its file's
    seek table and unpacked once.  A revisit's payload is null, while its digest and size are those of the page
    it repeats.  Rows of the index that are repeated are read again.
    """
    places = F.collect_list(F.struct("record_at", "record_bytes")).alias("places")
    frames = index.groupBy("file", "frame").agg(F.first("frame_bytes").alias("frame_bytes"), places)
    total = index.select("file", "frame", "frame_bytes").distinct().agg(F.sum("frame_bytes")).first()[0] or 0
    dealt = frames.repartitionByRange(total // task_bytes + 1, "file", "frame").sortWithinPartitions("file", "frame")
    names = [c.split()[0] for c in RECORD_SCHEMA.split(", ")]

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        unpack = zstandard.ZstdDecompressor()
        for batch in batches:
            for file, rows in batch.groupby("file"):
                store, path = fs.FileSystem.from_uri(file)
                with store.open_input_file(path) as stream:
                    table = read_seek_table(stream)
                    for number, places in zip(rows["frame"], rows["places"], strict=True):
                        at, size, _ = table[number]
                        stream.seek(at)
                        frame = unpack.decompress(stream.read(size))
                        spots = sorted((p["record_at"], p["record_bytes"]) for p in places)
                        out = pd.DataFrame([_parse(frame[a : a + n]) for a, n in spots], columns=names)
                        yield out.astype({"page_id": "Int64", "refers_to": "Int64"})

    return dealt.mapInPandas(read, RECORD_SCHEMA)
