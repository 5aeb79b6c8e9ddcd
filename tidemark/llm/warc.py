"""Web archives (WARC 1.1) compressed record by record with a dictionary of their own.

Each Spark partition becomes one archive file.  Its first records train a
Zstandard dictionary, which leads the file in a skippable frame; every record
then follows as a frame of its own, so a reader can start at any record.  The
files are written by Spark's text writer, which reaches any file system Spark
knows and commits only the files of tasks that succeeded.  The writer ends
each row with a separator; here it is an empty skippable frame, which every
Zstandard reader passes over.

Pages with equal payloads are archived once: the page with the smallest id is
a ``response`` record, the others are ``revisit`` records that refer to it.
"""

from __future__ import annotations

import hashlib
import re
import struct
from collections.abc import Iterable, Iterator
from itertools import chain

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Magic numbers of the frame that holds the dictionary and of the empty frame after each row.
DICTIONARY_MAGIC, EMPTY_FRAME = 0x184D2A5D, struct.pack("<II", 0x184D2A50, 0)
#: Size of an archive's dictionary, and how many bytes of its first records train it.
DICTIONARY_BYTES, TRAINING_BYTES = 16 << 10, 1 << 20
RECORD_COLUMNS = ("page_id long, url string, record_type string, refers_to long, payload_bytes long, "
                  "payload_digest string, payload binary")
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def write_archives(pages: DataFrame, path: str, page_id: str = "page_id", url: str = "url", html: str = "html",
                   min_revisit_bytes: int = 100, date: str = "1970-01-01T00:00:00Z") -> None:
    """Write one record per row of ``pages`` to archive files in the new folder ``path``.

    A null payload is an empty one.  Payloads below ``min_revisit_bytes`` are
    always ``response`` records, and so is every row that repeats the smallest
    id of its payload.  Null ids and null URLs are written as empty header
    fields.  An empty table gives archives without records.
    """
    body = F.encode(F.coalesce(F.col(html), F.lit("")), "UTF-8")
    pages = pages.select(F.col(page_id).alias("page_id"), F.col(url).alias("url"), body.alias("payload"),
                         F.sha2(body, 256).alias("digest"))
    large = pages.where(F.octet_length("payload") >= min_revisit_bytes).select("page_id", "digest")
    shared = (large.groupBy("digest").agg(F.min("page_id").alias("refers_to"), F.max("page_id").alias("last"))
                   .where(F.col("refers_to") < F.col("last")).drop("last"))
    revisits = large.join(shared, "digest").where(F.col("page_id") > F.col("refers_to")).distinct()
    records = pages.join(revisits, ["page_id", "digest"], "left")

    def archive(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for frames in _frames(chain.from_iterable(map(_records, batches)), date):
            yield pa.RecordBatch.from_pydict({"frame": pa.array(frames, pa.binary())})

    (records.mapInArrow(archive, "frame binary").select(F.col("frame").cast("string"))
            .write.option("lineSep", EMPTY_FRAME.decode("ascii")).text(path))


def read_archives(spark: SparkSession, path: str, with_payload: bool = False) -> DataFrame:
    """All records of the archives in ``path``, as ``RECORD_COLUMNS``; the payload only if asked for.

    Length and digest are those of the full payload: measured on the stored
    bytes of a response, taken from the headers of a revisit.
    """
    def records(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column("content"):
                yield from _parsed(content.as_buffer(), with_payload)

    files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(path).select("content")
    return files.mapInArrow(records, RECORD_COLUMNS)


def _records(batch: pa.RecordBatch) -> Iterator[tuple]:
    return zip(*(batch.column(c).to_pylist() for c in ("page_id", "url", "digest", "refers_to", "payload")))


def _frames(records: Iterator[tuple], date: str) -> Iterator[list[bytes]]:
    """The frames of one archive, in lists of about a megabyte."""
    first, size = [], 0
    for record in records:
        first.append(_record(*record, date))
        size += len(first[-1])
        if size >= TRAINING_BYTES:
            break
    if not first:
        return
    dictionary = _dictionary(first)
    compressor = zstandard.ZstdCompressor(dict_data=dictionary)
    raw = dictionary.as_bytes()
    out, size = [struct.pack("<II", DICTIONARY_MAGIC, len(raw)) + raw], 0
    for record in chain(first, (_record(*r, date) for r in records)):
        out.append(compressor.compress(record))
        size += len(out[-1])
        if size >= 1 << 20:
            yield out
            out, size = [], 0
    yield out


def _dictionary(samples: list[bytes]) -> zstandard.ZstdCompressionDict:
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples)
    except zstandard.ZstdError:  # too few or too uniform records to train on: their text itself serves
        return zstandard.ZstdCompressionDict(b"".join(samples)[:DICTIONARY_BYTES], zstandard.DICT_TYPE_RAWCONTENT)


def _record(page_id: int | None, url: str | None, digest: str, refers_to: int | None, payload: bytes, date: str) -> bytes:
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    # Control characters would end the header line early.
    target = re.sub(r"[\x00-\x20\x7f%]", lambda m: f"%{ord(m[0]):02X}", url or "")
    revisit = "" if refers_to is None else f"WARC-Refers-To: <urn:page:{refers_to}>\r\nWARC-Profile: {_REVISIT_PROFILE}\r\n"
    head = (f"WARC/1.1\r\nWARC-Type: {'response' if refers_to is None else 'revisit'}\r\n"
            f"WARC-Record-ID: <urn:page:{'' if page_id is None else page_id}>\r\nWARC-Date: {date}\r\n"
            f"WARC-Target-URI: {target}\r\nWARC-Payload-Digest: sha256:{digest}\r\n{revisit}"
            f"Content-Type: application/http; msgtype=response\r\nContent-Length: {len(block)}\r\n\r\n")
    return b"".join((head.encode(), block, b"\r\n\r\n"))


def _parsed(archive: pa.Buffer, with_payload: bool) -> Iterator[pa.RecordBatch]:
    """The records of one archive file, in batches of about 16 MB of payload."""
    data = memoryview(archive)
    if not data:
        return
    _, length = struct.unpack_from("<II", data)
    dictionary = zstandard.ZstdCompressionDict(bytes(data[8:8 + length]))
    reader = zstandard.ZstdDecompressor(dict_data=dictionary)
    schema = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()),
                        ("refers_to", pa.int64()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()),
                        ("payload", pa.binary())])
    rows, size = [], 0
    stream = reader.stream_reader(data[8 + length:], read_across_frames=True)
    for fields, block in _warc_blocks(stream):
        http, _, payload = block.partition(b"\r\n\r\n")
        refers_to = _page(fields.get("WARC-Refers-To"))
        if refers_to is None:
            measured = len(payload), hashlib.sha256(payload).hexdigest()
        else:
            measured = int(re.search(rb"Content-Length: (\d+)", http)[1]), fields["WARC-Payload-Digest"].removeprefix("sha256:")
        url = re.sub("%([0-9A-F]{2})", lambda m: chr(int(m[1], 16)), fields["WARC-Target-URI"]) or None
        rows.append((_page(fields["WARC-Record-ID"]), url, fields["WARC-Type"], refers_to, *measured,
                     payload if with_payload and refers_to is None else None))
        size += len(payload) if with_payload else 100
        if size >= 16 << 20:
            yield _batch(rows, schema)
            rows, size = [], 0
    if rows:
        yield _batch(rows, schema)


def _batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), schema.types)], schema=schema)


def _page(urn: str | None) -> int | None:
    number = (urn or "").removeprefix("<urn:page:").removesuffix(">")
    return int(number) if number else None


def _warc_blocks(stream) -> Iterator[tuple[dict[str, str], bytes]]:
    """Header fields and content block of each record of a decompressed archive."""
    held, at = b"", 0
    while True:
        while (end := held.find(b"\r\n\r\n", at)) < 0:
            more = stream.read(1 << 20)
            if not more:
                return
            held, at = held[at:] + more, 0
        fields = dict(line.split(": ", 1) for line in held[at:end].decode().split("\r\n")[1:])
        start, stop = end + 4, end + 4 + int(fields["Content-Length"])
        parts, have = [held], len(held)
        while have < stop + 4:
            parts.append(stream.read(1 << 20))
            have += len(parts[-1])
        held, at = b"".join(parts) if len(parts) > 1 else held, stop + 4
        yield fields, held[start:stop]
