"""Web archives with dictionary-compressed records.

Each file is a .warc.zst: a Zstandard dictionary, built from some of the records that the file
holds, stands in a skippable frame at its start, and every record is a frame of its own. So records
share what web pages have in common, and yet each can be read alone. A page whose payload another
page has as well is stored once; the other pages refer to it.
"""

from __future__ import annotations

import base64
import hashlib
import re
import struct
import uuid
from collections.abc import Iterable, Iterator
from itertools import chain

import pyarrow as pa
import zstandard as zstd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugeflow.llm.shared import file_system, run_folder, send_package

#: Magic number of the skippable frame that holds a dictionary.
DICTIONARY_FRAME = 0x184D2A5D
ZSTD_MAGIC = b"\x28\xb5\x2f\xfd"
DICTIONARY_BYTES = 1 << 16

#: A file's dictionary is built from its first records, up to so many bytes.
SAMPLE_BYTES = 1 << 22

#: Payloads from this size on are stored once.
LEAST_SHARED = 1000
READ_BYTES = 1 << 17


def record(page_id: int | None, url: str | None, payload: bytes, original: int | None,
           date: str) -> bytes:
    """A response record, or a revisit record without payload if ``original`` is given."""
    kind = "response" if original is None else "revisit"
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    http = ("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
            f"Content-Length: {len(payload)}\r\n\r\n").encode()
    # White space and control characters would break the header apart.
    target = re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", url or "about:blank")
    head = [f"WARC/1.1\r\nWARC-Type: {kind}", f"WARC-Record-ID: <urn:page:{page_id}>",
            f"WARC-Date: {date}", f"WARC-Target-URI: {target}",
            f"WARC-Payload-Digest: sha1:{digest}"]
    if original is not None:
        head += [f"WARC-Refers-To: <urn:page:{original}>",
                 "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
        payload = b""
    head += ["Content-Type: application/http; msgtype=response",
             f"Content-Length: {len(http) + len(payload)}"]
    return "\r\n".join(head).encode() + b"\r\n\r\n" + http + payload + b"\r\n\r\n"


def write_archive(path: str, records: Iterable[bytes]) -> None:
    """Write records to one file, with a dictionary of their own if they are enough to build one."""
    records, first, size = iter(records), [], 0
    for r in records:
        first.append(r)
        size += len(r)
        if size >= SAMPLE_BYTES:
            break
    try:
        shared = zstd.train_dictionary(DICTIONARY_BYTES, [r[:1 << 15] for r in first], k=200, d=8)
    except zstd.ZstdError:  # Too few records, or too little in common.
        shared = None
    files, inner = file_system(path)
    with files.open_output_stream(inner) as out:
        if shared:
            data = shared.as_bytes()
            out.write(struct.pack("<II", DICTIONARY_FRAME, len(data)) + data)
        compressor = zstd.ZstdCompressor(dict_data=shared)
        for r in chain(first, records):
            out.write(compressor.compress(r))


def read_archive(path: str) -> Iterator[bytes]:
    """The records of one file, decompressed one by one."""
    files, inner = file_system(path)
    with files.open_input_stream(inner) as source:
        data, shared = source.read(READ_BYTES), None
        if len(data) >= 8 and struct.unpack("<I", data[:4])[0] == DICTIONARY_FRAME:
            size = 8 + struct.unpack("<I", data[4:8])[0]
            while len(data) < size:
                data += source.read(size - len(data))
            found, data = data[8:size], data[size:]
            if found.startswith(ZSTD_MAGIC):
                found = zstd.ZstdDecompressor().decompress(found)
            shared = zstd.ZstdCompressionDict(found)
        decompressor = zstd.ZstdDecompressor(dict_data=shared)
        data = data or source.read(READ_BYTES)
        while data:
            frame, parts = decompressor.decompressobj(), []
            while not frame.eof:
                if not data:
                    raise ValueError(f"{path} ends within a record")
                parts.append(frame.decompress(data))
                data = frame.unused_data if frame.eof else source.read(READ_BYTES)
            data = data or source.read(READ_BYTES)
            yield b"".join(parts)


def parsed(entry: bytes) -> dict:
    """The headers of a record by lower-case name, its HTTP headers likewise, and its payload."""
    head, _, block = entry.partition(b"\r\n\r\n")
    fields = [dict((k.lower(), v) for k, _, v in (x.partition(": ") for x in part.split("\r\n")[1:]))
              for part in (head.decode(), block.partition(b"\r\n\r\n")[0].decode())]
    block = block[:int(fields[0]["content-length"])]
    return {"warc": fields[0], "http": fields[1], "payload": block.partition(b"\r\n\r\n")[2]}


def write_pages(pages: DataFrame, folder: str, date: str = "2000-01-01T00:00:00Z",
                id_column: str = "page_id", url_column: str = "url",
                html_column: str = "html") -> list[str]:
    """Archive every page in files in ``folder``; return their names.

    Of pages with equal payloads of at least LEAST_SHARED bytes, the one with the largest id is
    stored as a response, and the others revisit it. A null payload is stored as an empty one. Rows
    that share both id and payload are stored alike; rows without an id are always responses.
    """
    send_package(pages.sparkSession)
    files, root = file_system(folder)
    files.create_dir(root)
    html = F.coalesce(pages[html_column], F.lit("")).cast("binary")
    rows = pages.select(pages[id_column].cast("long").alias("page_id"), pages[url_column].alias("url"),
                        html.alias("html"), F.sha1(html).alias("digest"))
    large = rows.where(F.octet_length("html") >= LEAST_SHARED).select("page_id", "digest")
    originals = large.groupBy("digest").agg(F.max("page_id").alias("original"),
                                            F.count("*").alias("n")).where("n > 1").drop("n")
    revisits = large.join(originals, "digest").where("page_id != original").distinct()

    def archive(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        entries = (record(*row, date) for batch in batches for i in range(0, len(batch), 100)
                   for row in zip(*(c.to_pylist() for c in batch.slice(i, 100).columns), strict=True))
        first = next(entries, None)
        names = []
        if first is not None:
            names.append(f"{uuid.uuid4().hex}.warc.zst")
            write_archive(f"{folder}/{names[0]}", chain([first], entries))
        yield pa.RecordBatch.from_arrays([pa.array(names, pa.string())], ["file"])

    marked = rows.join(revisits, ["page_id", "digest"], "left")
    written = marked.select("page_id", "url", "html", "original").mapInArrow(archive, "file string")
    return [r.file for r in written.collect()]


def read_pages(spark: SparkSession, folder: str, names: list[str]) -> DataFrame:
    """One row per archived page, from the files alone.

    Columns: page_id, payload_bytes, payload_digest (hexadecimal SHA-1), record_type, refers_to.
    A response whose payload does not have its digest is an error.
    """
    send_package(spark)
    schema = ("page_id long, payload_bytes long, payload_digest string, record_type string, "
              "refers_to long")
    if not names:
        return spark.createDataFrame([], schema)

    def number(urn: str | None) -> int | None:
        value = (urn or "None").strip("<>").rpartition(":")[2]
        return None if value == "None" else int(value)

    def row(entry: bytes) -> tuple:
        found = parsed(entry)
        warc = found["warc"]
        digest = base64.b32decode(warc["warc-payload-digest"].partition(":")[2])
        if warc["warc-type"] == "response" and hashlib.sha1(found["payload"]).digest() != digest:
            raise ValueError(f"{warc['warc-record-id']} does not have its digest")
        return (number(warc["warc-record-id"]), int(found["http"]["content-length"]), digest.hex(),
                warc["warc-type"], number(warc.get("warc-refers-to")))

    def listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kinds = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int64()]
        for batch in batches:
            for name in batch.column(0).to_pylist():
                rows = [row(entry) for entry in read_archive(f"{folder}/{name}")]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, k) for c, k in zip(zip(*rows, strict=True), kinds, strict=True)],
                    ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"])

    files = spark.createDataFrame([(n,) for n in names], "file string").repartition(len(names))
    return files.mapInArrow(listed, schema)


def page_archive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive ``pages`` in the shared folder and list what the archives hold."""
    folder = run_folder(spark, "warc")
    return read_pages(spark, folder,
                      write_pages(spark.read.parquet(f"{tables_dir}/pages.parquet"), folder))
