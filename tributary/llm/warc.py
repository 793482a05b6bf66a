"""Web archives in WARC 1.1, each record a Zstandard frame of its own under a dictionary that the archive carries.

An archive starts with a skippable frame that holds the dictionary, built from records of
that archive. Then come the records, each followed by an empty skippable frame, which readers pass over.
Archives are written by Spark's own file writer, so tasks can be run again and any shared store works.
"""

from __future__ import annotations

import hashlib
import json
import re
import struct
import uuid
from collections.abc import Iterator
from itertools import islice

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tributary.llm.batches import map_batches

#: Magic number of the frame that holds a dictionary, and a whole empty skippable frame. The latter is plain ASCII,
#: so it serves as the separator of Spark's text writer.
DICTIONARY_MAGIC = 0x184D2A5D
EMPTY_FRAME = "P*M\x18\0\0\0\0"
FRAME_MAGIC = 0xFD2FB528

#: Payloads from this size on are stored once; equal later ones refer to the first.
LEAST_SHARED = 100
DICTIONARY_BYTES, SAMPLE_BYTES = 32_768, 2_000_000
#: Bytes of payloads that an archive holds, about.
ARCHIVE_BYTES = 64_000_000

_CONTROL = re.compile(r"[\x00-\x1f\x7f]")


def _record(page: int, url: str, payload: bytes, digest: str, refers_to: int | None) -> bytes:
    """One WARC record; a revisit keeps the headers of the answer, with the payload's size, but not the payload."""
    name = "<urn:uuid:{}>".format
    kind = "response" if refers_to is None else "revisit"
    answer = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = answer + (payload if refers_to is None else b"")
    escaped = _CONTROL.sub(lambda c: f"%{ord(c[0]):02X}", url)  # a header is one line
    lines = ["WARC/1.1", f"WARC-Type: {kind}", f"WARC-Record-ID: {name(uuid.UUID(int=page % 2**128))}",
             "WARC-Date: 1970-01-01T00:00:00Z", f"WARC-Target-URI: {escaped}", f"WARC-Payload-Digest: sha256:{digest}",
             f"Content-Type: application/http; msgtype=response\r\nContent-Length: {len(block)}"]
    if escaped != url:
        lines.append(f"Original-URL: {json.dumps(url)}")
    if refers_to is not None:
        lines += ["WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
                  f"WARC-Refers-To: {name(uuid.UUID(int=refers_to % 2**128))}"]
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def _page(record_id: str) -> int:
    """The page number in a record's name."""
    number = uuid.UUID(record_id.strip("<>").removeprefix("urn:uuid:")).int
    return number - 2**128 if number >= 2**127 else number


def _dictionary(records: list[bytes]) -> bytes:
    """A dictionary from the first records of an archive; empty if they are too few to build one."""
    total, sample = 0, []
    for record in records:
        if total > SAMPLE_BYTES:
            break
        sample.append(record[:20_000])
        total += len(sample[-1])
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, sample, k=200, d=8).as_bytes()
    except zstandard.ZstdError:
        return b""


def write_archives(pages: DataFrame, path: str, key: str = "page_id", url: str = "url", payload: str = "html") -> None:
    """Writes a record per page to archives of about ``ARCHIVE_BYTES`` in the folder ``path``.

    The payload is the text in UTF-8 (null: empty). Of equal payloads of at least 100 bytes the one with the smallest
    key is stored as a response and the others refer to it. Keys are whole numbers and not null; a null URL is empty.
    Control characters of a URL are escaped, and the URL as it was stands in a header of its own.
    """
    data = F.coalesce(pages[payload].cast("binary"), F.lit(b""))
    rows = pages.select(pages[key].cast("long").alias("page_id"), F.coalesce(pages[url].cast("string"), F.lit("")).alias("url"),
                        data.alias("payload"), F.sha2(data, 256).alias("digest"))
    # only digests that occur again need the first page's number
    shared = (rows.filter(F.length("payload") >= LEAST_SHARED).groupBy("digest")
              .agg(F.min("page_id").alias("first"), F.count("*").alias("n")).filter("n > 1").select("digest", "first"))
    again = (rows.filter(F.length("payload") >= LEAST_SHARED).select("page_id", "digest").join(shared, "digest")
             .filter("page_id > first").select("page_id", "first"))
    size = rows.agg(F.sum(F.length("payload"))).first()[0] or 0
    marked = rows.repartition(size // ARCHIVE_BYTES + 1, "page_id").join(again, "page_id", "left")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compressor = None
        for batch in batches:
            frames, rows = [], batch.to_pydict()
            records = [_record(*row) for row in zip(*(rows[c] for c in ("page_id", "url", "payload", "digest", "first")), strict=True)]
            if compressor is None and records:
                held = _dictionary(records)
                compressor = zstandard.ZstdCompressor(
                    level=3, write_checksum=True, dict_data=zstandard.ZstdCompressionDict(held) if held else None)
                frames = [struct.pack("<II", DICTIONARY_MAGIC, len(held)) + held] if held else []
            frames += [compressor.compress(record) for record in records]
            yield pa.RecordBatch.from_arrays([pa.array(frames, pa.binary())], ["frame"])

    archives = map_batches(marked.select("page_id", "url", "payload", "digest", "first"), run, "frame binary")
    archives.select(F.col("frame").cast("string")).write.option("lineSep", EMPTY_FRAME).text(path)


def frames(data: bytes) -> Iterator[tuple[int, int, int]]:
    """(magic number, start, end) of every Zstandard or skippable frame, found from their headers."""
    at = 0
    while at < len(data):
        magic, = struct.unpack_from("<I", data, at)
        start = at
        if magic >> 4 == 0x184D2A5:
            at += 8 + struct.unpack_from("<I", data, at + 4)[0]
        elif magic == FRAME_MAGIC:
            flags = data[at + 4]
            single, size = flags >> 5 & 1, (0, 2, 4, 8)[flags >> 6]
            at += 5 + (not single) + (0, 1, 2, 4)[flags & 3] + (size or single)
            last = False
            while not last:
                header = int.from_bytes(data[at:at + 3], "little")
                last = bool(header & 1)
                at += 3 + (1 if header >> 1 & 3 == 1 else header >> 3)  # a repeated byte is stored once
            at += 4 * (flags >> 2 & 1)
        else:
            raise ValueError(f"no frame starts at byte {at}")
        yield magic, start, at


def parse_archive(data: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """The headers and the block of every record of an archive."""
    reader = zstandard.ZstdDecompressor()
    view = memoryview(data)
    for magic, start, end in frames(data):
        if magic == DICTIONARY_MAGIC:
            reader = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(bytes(view[start + 8:end])))
        elif magic == FRAME_MAGIC:
            head, _, rest = reader.decompress(view[start:end]).partition(b"\r\n\r\n")
            headers = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
            yield headers, rest[:int(headers["Content-Length"])]


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """A row per record of the archives in ``path``: page_id, url, record_type, refers_to, payload, payload_bytes, payload_digest.

    A revisit has no payload; its size and digest are those of the full payload that it refers to.
    The payload of a response is checked against the digest in its headers.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for archive in batch["content"]:
                yield from _batches(map(_row, parse_archive(archive.as_py())))

    files = spark.read.format("binaryFile").load(path).select("content")
    return map_batches(files, run, "page_id long, url string, record_type string, refers_to long, payload binary, "
                                   "payload_bytes long, payload_digest string")


def _row(record: tuple[dict[str, str], bytes]) -> tuple:
    headers, block = record
    answer, _, payload = block.partition(b"\r\n\r\n")
    size = int(answer.rpartition(b"Content-Length: ")[2])
    digest = headers["WARC-Payload-Digest"].removeprefix("sha256:")
    whole = headers["WARC-Type"] == "response"
    if whole and hashlib.sha256(payload).hexdigest() != digest:
        raise ValueError(f"damaged record {headers['WARC-Record-ID']}")
    url = json.loads(headers["Original-URL"]) if "Original-URL" in headers else headers["WARC-Target-URI"]
    other = headers.get("WARC-Refers-To")
    return (_page(headers["WARC-Record-ID"]), url, headers["WARC-Type"], other and _page(other), payload if whole else None, size, digest)


def _batches(rows: Iterator[tuple], most: int = 500) -> Iterator[pa.RecordBatch]:
    schema = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64()),
                        ("payload", pa.binary()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string())])
    while part := list(islice(rows, most)):
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*part, strict=True), schema, strict=True)], schema=schema)
