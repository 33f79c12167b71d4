"""Write web pages to WARC archives compressed with a shared dictionary.

The dictionary is built from a bounded sample of the records themselves. It stands
in a skippable frame at the head of each archive, and every record is a Zstandard
frame of its own, so an archive needs nothing else to be read and a record can be
read alone. Of equal payloads one is stored and the others refer to it.
"""

from __future__ import annotations

import hashlib
import io
import re
import struct
import uuid
from collections.abc import Iterator
from datetime import datetime, timezone

import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricetrail.llm.tables import stored
from pricetrail.sources import workspace

#: Marks the skippable frame that holds an archive's dictionary.
DICTIONARY_FRAME = 0x184D2A5D
IDENTICAL = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORDS = "page_id long, url string, record_type string, refers_to long, payload_bytes long, payload_digest string, payload binary"


def record(page_id: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None, date: str) -> bytes:
    """A response record, or a revisit without payload if it refers to another page."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=UTF-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    head = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}", f"WARC-Record-ID: <urn:page:{'' if page_id is None else page_id}>",
            f"WARC-Date: {date}", f"WARC-Payload-Digest: sha256:{digest}"]
    if url:
        head.append("WARC-Target-URI: " + re.sub(r"[\x00-\x20\x7f]", lambda c: f"%{ord(c[0]):02X}", url))
    if refers_to is not None:
        head += [f"WARC-Refers-To: <urn:page:{refers_to}>", f"WARC-Profile: {IDENTICAL}"]
    head += ["Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}", "", ""]
    return "\r\n".join(head).encode() + block + b"\r\n\r\n"


def _open(path: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(re.sub("^(file:)?/+", "file:///", path))


def build_dictionary(pages: DataFrame, date: str, size: int = 1 << 16, sample: int = 1000, sample_chars: int = 1 << 14) -> bytes:
    """A dictionary from the heads of at most `sample` records; empty if they are too few.
    The records are chosen by id before any text is read."""
    chosen = pages.select("page_id").orderBy(F.xxhash64("page_id"), "page_id").limit(sample).distinct()
    heads = pages.select("page_id", "url", F.substring("html", 1, sample_chars).alias("html"))
    rows = heads.join(F.broadcast(chosen), "page_id", "left_semi").limit(sample).collect()
    samples = [record(r["page_id"], r["url"], (r["html"] or "").encode(), "0" * 64, None, date) for r in rows]
    try:
        return zstandard.train_dictionary(size, samples).as_bytes()
    except zstandard.ZstdError:  # raised for too little text, which a dictionary would not help
        return b""


def write_archives(pages: DataFrame, folder: str, min_bytes: int = 100, archive_bytes: int = 1 << 30) -> DataFrame:
    """Writes a record for each page (page_id, url, html) to archives in `folder`,
    which must be shared storage, and returns their (path, records).

    Among pages with equal payloads of at least `min_bytes`, the one with the least
    page_id is a response and the others revisit it; smaller payloads are always
    responses. A null html is empty. Repeated rows with the least id are responses
    each; a page without an id revisits one that has. Only the archives returned
    count: a task that was run again leaves a file that is not listed.
    """
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    dictionary = build_dictionary(pages, date)
    rows = pages.select(F.col("page_id").cast("long").alias("page_id"), "url", F.encode(F.coalesce("html", F.lit("")), "UTF-8").alias("payload"))
    rows = rows.withColumn("digest", F.sha2("payload", 256))
    firsts = rows.where(F.length("payload") >= min_bytes).groupBy("digest").agg(F.min("page_id").alias("first"), F.count(F.lit(1)).alias("n"))
    rows = rows.join(firsts.where("n > 1").select("digest", "first"), "digest", "left")
    rows = rows.withColumn("refers_to", F.when(~F.col("page_id").eqNullSafe(F.col("first")), F.col("first")))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shared = zstandard.ZstdCompressionDict(dictionary) if dictionary else None
        compressor, out, path, n = zstandard.ZstdCompressor(dict_data=shared), None, "", 0
        listed = lambda: pa.RecordBatch.from_pydict({"path": [path], "records": pa.array([n], pa.int64())})
        for batch in batches:
            for row in zip(*(batch[c] for c in ("page_id", "url", "payload", "digest", "refers_to"))):
                if out is None:
                    path, n = f"{folder}/{uuid.uuid4().hex}.warc.zst", 0
                    files, name = _open(path)
                    files.create_dir(name.rpartition("/")[0])
                    out = files.open_output_stream(name, compression=None)
                    if dictionary:
                        out.write(struct.pack("<II", DICTIONARY_FRAME, len(dictionary)) + dictionary)
                page_id, url, payload, digest, refers_to = (x.as_py() for x in row)
                out.write(compressor.compress(record(page_id, url, payload, digest, refers_to, date)))
                n += 1
                if out.tell() >= archive_bytes:
                    out.close()
                    yield listed()
                    out = None
        if out is not None:
            out.close()
            yield listed()

    return stored(rows.select("page_id", "url", "payload", "digest", "refers_to").mapInArrow(write, "path string, records long"), "archives")


def _parse(stream: io.BufferedReader) -> Iterator[dict]:
    while head := stream.readline():
        if head == b"\r\n":
            continue
        fields = {}
        while (line := stream.readline()) not in (b"\r\n", b""):
            name, _, value = line.decode().partition(":")
            fields[name.lower()] = value.strip()
        http, _, payload = stream.read(int(fields["content-length"])).partition(b"\r\n\r\n")
        number = lambda name: int(m[1]) if (m := re.fullmatch(r"<urn:page:(-?\d+)>", fields.get(name, ""))) else None
        kept = fields["warc-type"] == "response"
        yield {
            "page_id": number("warc-record-id"), "url": fields.get("warc-target-uri"), "record_type": fields["warc-type"], "refers_to": number("warc-refers-to"),
            "payload_bytes": len(payload) if kept else int(re.search(rb"Content-Length: (\d+)", http)[1]),
            "payload_digest": hashlib.sha256(payload).hexdigest() if kept else fields["warc-payload-digest"].removeprefix("sha256:"),
            "payload": payload if kept else None}


def read_archives(archives: DataFrame) -> DataFrame:
    """The records of the archives at `path`: page_id, url, record_type, refers_to,
    payload_bytes, payload_digest and payload. Size and digest are those of the full
    payload; a revisit has no payload of its own."""
    schema = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64()),
                        ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("payload", pa.binary())])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path in batch["path"].to_pylist():
                files, name = _open(path)
                with files.open_input_stream(name, compression=None) as raw:
                    head = raw.read(8)
                    kind, size = struct.unpack("<II", head) if len(head) == 8 else (0, 0)
                    shared = zstandard.ZstdCompressionDict(raw.read(size)) if kind == DICTIONARY_FRAME else None
                    if shared is None:
                        raw = files.open_input_stream(name, compression=None)
                    frames = zstandard.ZstdDecompressor(dict_data=shared).stream_reader(raw, read_across_frames=True)
                    rows, size = [], 0
                    for r in _parse(io.BufferedReader(frames, 1 << 16)):
                        rows.append(r)
                        size += len(r["payload"] or b"")
                        if size > 1 << 23 or len(rows) == 10_000:
                            yield pa.RecordBatch.from_pylist(rows, schema)
                            rows, size = [], 0
                    if rows:
                        yield pa.RecordBatch.from_pylist(rows, schema)

    files = archives.count()
    return archives.select("path").repartition(max(1, files)).mapInArrow(read, RECORDS)


def archive_pages(pages: DataFrame) -> DataFrame:
    """Writes the pages to archives in a new folder of the session's shared storage
    and returns the records read back from there."""
    return read_archives(write_archives(pages, workspace.new_lake(pages.sparkSession, "warc")))
