"""Convert WARC 1.1 records between rows and ``.warc.gz`` files with one gzip member per record.

Three binary columns hold a record's exact bytes: ``warc_header`` and ``http_header``, each with
its terminating blank line, and ``payload``. A record whose block is not an HTTP message has an
empty ``http_header``. I/O uses Spark's built-in readers and writers, so it works on any file
system and task retries leave no partial files.
"""

import gzip
import io
import re
from collections.abc import Iterator
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lendflow.sources.storage import Folder

RECORD_COLUMNS = ("warc_header", "http_header", "payload")

_HEADER_TERMINATOR = b"\r\n\r\n"
_GZIP_MAGIC = b"\x1f\x8b"
_BATCH_BYTES = 8 << 20


def get_header_field(name: str) -> Column:
    """Return the value of a ``warc_header`` field, or null if it is missing."""
    pattern = rf"(?i)\n{re.escape(name)}:[ \t]*([^\r\n]*)"
    return F.nullif(
        F.regexp_extract(F.col("warc_header").cast("string"), pattern, 1), F.lit("")
    )


def sha1_base32(content: Column) -> Column:
    """Return the SHA-1 of ``content`` in uppercase base32, the format used for WARC digests."""

    def hex_to_base32(hex_digest: Column) -> Column:
        chunks = (
            F.conv(F.substring(hex_digest, start, 10), 16, 32)
            for start in range(1, 40, 10)
        )
        return F.concat(*(F.lpad(chunk, 8, "0") for chunk in chunks))

    # Wrap the digest in a single-element array so it is computed once for all four chunks.
    base32hex = F.transform(F.array(F.sha1(content)), hex_to_base32)[0]
    return F.translate(
        base32hex,
        "0123456789ABCDEFGHIJKLMNOPQRSTUV",
        "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567",
    )


def write_warc_files(
    records: DataFrame, path: str, records_per_file: int = 5000
) -> None:
    """Write records as ``.warc.gz`` files into ``path``, which must not exist yet."""
    # Spark's text writer copies bytes unchanged and appends a line separator to each row. Every
    # gzip member ends in a null byte, so strip that byte and let the separator restore it.
    members = records.select(F.concat(*RECORD_COLUMNS)).mapInArrow(
        _compress, "member binary"
    )
    writer = members.select(F.col("member").cast("string")).write
    writer.option("maxRecordsPerFile", records_per_file).text(
        path, "none", lineSep="\0"
    )
    folder = Folder(records.sparkSession, path)
    for name in folder.find("part-*.txt"):
        (folder / name).move_to(folder / f"{name.removesuffix('.txt')}.warc.gz")


def read_warc_files(spark: SparkSession, path: str) -> DataFrame:
    """Recursively read the records of all ``.warc`` and ``.warc.gz`` files under ``path``.

    Each task holds one file's raw bytes at a time. Truncated or malformed files raise an error.
    """
    files = spark.read.format("binaryFile").load(
        path, recursiveFileLookup=True, pathGlobFilter="*.{warc,warc.gz}"
    )
    schema = ", ".join(f"{name} binary" for name in RECORD_COLUMNS)
    return files.select("path", "content").mapInArrow(_parse_files, schema)


def parse_records(stream: BinaryIO) -> Iterator[tuple[bytes, bytes, bytes]]:
    """Yield ``(warc_header, http_header, payload)`` for each record in an uncompressed stream."""
    while first_line := stream.readline():
        lines = [first_line]
        while lines[-1] not in (b"\r\n", b""):
            lines.append(stream.readline())
        header = b"".join(lines)
        length_match = re.search(rb"(?i)\ncontent-length:[ \t]*(\d+)", header)
        if not header.startswith(b"WARC/") or not length_match:
            raise ValueError(f"expected a WARC header, not {header[:60]!r}")
        block = stream.read(int(length_match[1]))
        if stream.read(len(_HEADER_TERMINATOR)) != _HEADER_TERMINATOR:
            raise ValueError("a record does not end where its Content-Length says")
        payload_start = 0
        if re.search(rb"(?i)\ncontent-type:[ \t]*application/http", header):
            http_header, terminator, _ = block.partition(_HEADER_TERMINATOR)
            payload_start = len(http_header) + len(terminator)
        yield header, block[:payload_start], block[payload_start:]


def _compress(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def gzip_without_trailing_null(record: bytes) -> bytes:
        member = gzip.compress(record + _HEADER_TERMINATOR, 6, mtime=0)
        # A gzip member ends with its uncompressed size. At 16 MB or more the last byte is nonzero,
        # so append an empty member to supply the trailing null byte.
        return (member + gzip.compress(b"", mtime=0) if member[-1] else member)[:-1]

    for batch in batches:
        members = [
            gzip_without_trailing_null(record.as_py()) for record in batch.column(0)
        ]
        yield pa.record_batch({"member": pa.array(members, pa.binary())})


def _parse_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for path, content in zip(batch["path"], batch["content"]):
            stream = io.BufferedReader(pa.BufferReader(content.as_buffer()))
            if stream.peek(2).startswith(_GZIP_MAGIC):
                stream = gzip.GzipFile(fileobj=stream)
            try:
                yield from _batch_records(parse_records(stream))
            except (ValueError, EOFError, gzip.BadGzipFile) as error:
                raise ValueError(f"{path} is not a whole WARC file: {error}") from error


def _batch_records(records: Iterator[tuple[bytes, ...]]) -> Iterator[pa.RecordBatch]:
    buffer, buffered_bytes = [], 0
    for record in records:
        buffer.append(record)
        buffered_bytes += sum(map(len, record))
        if buffered_bytes >= _BATCH_BYTES:
            yield pa.record_batch(dict(zip(RECORD_COLUMNS, zip(*buffer))))
            buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.record_batch(dict(zip(RECORD_COLUMNS, zip(*buffer))))
