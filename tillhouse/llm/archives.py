"""Read and write web archives: legacy ARC (versions 1 and 2) and WARC (ISO 28500).

I/O uses Spark's built-in readers and writers, so any storage that Spark supports will work and failed tasks leave no
partial output. Each file (uncompressed or gzipped, at most 2 GB) is read by a single task and decompressed as a stream.
"""

import io
import re
import zlib
from collections.abc import Callable, Iterator
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillhouse.sources.folders import StoragePath

_BATCH_BYTES = 1 << 20
# Deflate's maximum compression ratio is about 1000:1, so a chunk never decompresses to much more than 8 MB.
_COMPRESSED_CHUNK_BYTES = 8 << 10
_COMMON_FIELDS = (
    "file string, offset long, http_head binary, payload binary, problem string"
)

# ARC record header patterns by format version. Old crawlers left spaces in URLs and content types.
_ARC_HEADER_PREFIX = (
    rb"(?P<url>\S.*?) (?P<ip>\S+) (?P<date>\d{8,14}) (?P<content_type>.*)"
)
_ARC_HEADER_PATTERNS = {
    1: re.compile(_ARC_HEADER_PREFIX + rb" (?P<length>\d{1,12})"),
    2: re.compile(
        _ARC_HEADER_PREFIX
        + rb" (?P<status>\S+) (?P<checksum>\S+) (?P<location>\S+) \S+ \S+ (?P<length>\d{1,12})"
    ),
}
_ARC_FIELDS = ("url", "ip", "date", "content_type", "status", "checksum", "location")
_MAX_LINE_BYTES = 1 << 16
_END_OF_HTTP_HEAD = re.compile(rb"\r?\n\r?\n")
_NOT_PADDING = re.compile(rb"[^\x00]")

Record = dict[str, object]


def read_arc(spark: SparkSession, path: str) -> DataFrame:
    """Read ARC files into one row per record, including version blocks.

    Each row has ``file``, the uncompressed ``offset``, ``version``, the header fields as strings, and the content split
    into ``http_head`` (empty except for HTTP responses) and ``payload``. Corrupt data produces a row with only
    ``file``, ``offset`` and ``problem`` set, and parsing resumes at the next header line. Empty files produce no rows.
    """
    return _read_archives(
        spark,
        path,
        _parse_arc_records,
        ", ".join(["version int", *(f"{name} string" for name in _ARC_FIELDS)]),
    )


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """Read WARC files into one row per record.

    Each row has ``file``, ``offset``, ``headers`` (keyed by lowercase name), ``http_head`` and ``payload``.
    Corrupt records are reported as in ``read_arc``.
    """
    return _read_archives(
        spark, path, _parse_warc_records, "headers map<string, string>"
    )


def write_records(
    records_df: DataFrame, output_dir: str, extension: str, compression_level: int = 1
) -> None:
    """Write the binary ``record`` column to a new directory, one file per partition.

    Each record is compressed at ``compression_level`` into a separate gzip member, as archive indexes expect.
    """

    @arrow_udf("string")
    def compress(column: pa.Array) -> pa.Array:
        # The text writer appends a separator to each value, so strip each gzip member's trailing zero byte and let the
        # separator restore it. That is the high byte of the record size, which is nonzero from 16 MB up; in that case,
        # append an empty member to supply the zero.
        members = (
            zlib.compress(record, compression_level, wbits=31)
            for record in column.to_pylist()
        )
        members = (
            member + zlib.compress(b"", wbits=31) if member[-1] else member
            for member in members
        )
        return pa.array([member[:-1] for member in members], pa.binary()).view(
            pa.string()
        )

    records_df.select(compress("record")).write.text(output_dir, lineSep="\0")
    output_path = StoragePath(records_df.sparkSession, output_dir)
    for name in output_path.names():
        if name.endswith(".txt"):
            (output_path / name).move_to(
                output_path / f"{name.removesuffix('.txt')}.{extension}.gz"
            )


def _read_archives(
    spark: SparkSession,
    path: str,
    parse: Callable[[BinaryIO], Iterator[Record]],
    fields_ddl: str,
) -> DataFrame:
    schema = StructType.fromDDL(f"{_COMMON_FIELDS}, {fields_ddl}")
    arrow_schema = to_arrow_schema(schema)

    def parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, buffered_bytes = [], 0
        for batch in batches:
            for file, content in zip(batch["path"].to_pylist(), batch["content"]):
                for record in _parse_archive(
                    memoryview(content.as_buffer()).cast("B"), parse
                ):
                    rows.append(record | {"file": file})
                    buffered_bytes += (
                        len(record.get("payload", b""))
                        + len(record.get("http_head", b""))
                        + 1024
                    )
                    if buffered_bytes > _BATCH_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, arrow_schema)
                        rows, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(rows, arrow_schema)

    return (
        spark.read.format("binaryFile")
        .load(path)
        .select("path", "content")
        .mapInArrow(parse_batches, schema)
    )


class _MultiMemberGzipReader(io.RawIOBase):
    """Streaming decompressor for concatenated gzip members with optional zero padding between them.

    Archives have one member per record, and ``gzip.GzipFile`` takes as long to initialize a small member as to
    decompress it.
    """

    def __init__(self, compressed: memoryview):
        self._parts = self._unpack(compressed)
        self._held = memoryview(b"")

    def readable(self) -> bool:
        return True

    def readinto(self, buffer: memoryview) -> int:
        pending = self._held or memoryview(next(self._parts, b""))
        size = min(len(pending), len(buffer))
        buffer[:size], self._held = pending[:size], pending[size:]
        return size

    @staticmethod
    def _unpack(compressed: memoryview) -> Iterator[bytes]:
        position = 0
        while match := _NOT_PADDING.search(compressed, position):
            decompressor = zlib.decompressobj(wbits=31)
            position = match.start()
            while not decompressor.eof:
                if not (
                    chunk := compressed[position : position + _COMPRESSED_CHUNK_BYTES]
                ):
                    raise EOFError("the file ends inside a gzip member")
                if decompressed := decompressor.decompress(chunk):
                    yield decompressed
                position += len(chunk) - len(decompressor.unused_data)


def _parse_archive(
    content: memoryview, parse: Callable[[BinaryIO], Iterator[Record]]
) -> Iterator[Record]:
    stream = (
        io.BufferedReader(_MultiMemberGzipReader(content))
        if content[:2] == b"\x1f\x8b"
        else io.BytesIO(content)
    )
    offset, prev_corrupt = 0, False
    try:
        for record in parse(stream):
            # Report only the first error in a run of corrupt lines.
            if not (prev_corrupt and "problem" in record):
                yield record
            offset, prev_corrupt = record["offset"], "problem" in record
    except (EOFError, zlib.error) as error:
        yield {
            "offset": offset,
            "problem": f"damaged compression after this offset: {error}",
        }


def _parse_arc_records(stream: BinaryIO) -> Iterator[Record]:
    version, position = 1, 0
    while line := stream.readline(_MAX_LINE_BYTES):
        offset, position = position, position + len(line)
        if not (line := line.strip()):
            continue
        # A version block's header already uses the format version declared in its body. Both formats end with the
        # length, so the version 1 pattern is enough to read the block.
        is_version_block = line.startswith(b"filedesc:")
        if not (
            header := _ARC_HEADER_PATTERNS[
                1 if is_version_block else version
            ].fullmatch(line)
        ):
            yield {
                "offset": offset,
                "problem": f"not a header line of version {version}",
            }
            continue
        block = _read_bytes(stream, int(header["length"]))
        terminator = b"" if is_version_block else stream.read(1)
        position += len(block) + len(terminator)
        if is_version_block:
            version = 2 if block.startswith(b"2 ") else 1
            header = _ARC_HEADER_PATTERNS[version].fullmatch(line)
        if len(block) < int(line.rpartition(b" ")[2]) or terminator.strip():
            yield {
                "offset": offset,
                "problem": "the content does not have its declared length",
            }
        elif is_version_block and not (header and block.startswith(b"%d " % version)):
            yield {"offset": offset, "problem": "not a version block of version 1 or 2"}
        else:
            fields = {
                name: value.decode(errors="replace")
                for name, value in header.groupdict().items()
            }
            yield {"offset": offset, "version": version} | fields | _split_http_block(
                block, line[:4].lower() == b"http"
            )


def _parse_warc_records(stream: BinaryIO) -> Iterator[Record]:
    position = 0
    while line := stream.readline(_MAX_LINE_BYTES):
        offset, position = position, position + len(line)
        if not line.startswith(b"WARC/"):
            if line.strip():
                yield {"offset": offset, "problem": "not the start of a record"}
            continue
        headers, name = {}, ""
        for line in iter(stream.readline, b""):
            position += len(line)
            if not (text := line.decode(errors="replace").rstrip()):
                break
            if text[0] in " \t" and name:
                headers[name] += f" {text.strip()}"
            else:
                name, _, value = text.partition(":")
                headers[name := name.lower()] = value.strip()
        length = (
            int(headers["content-length"])
            if headers.get("content-length", "").isdecimal()
            else -1
        )
        block = _read_bytes(stream, length)
        position += len(block)
        if len(block) != length:
            yield {
                "offset": offset,
                "problem": "the content does not have its declared length",
            }
        else:
            is_http = headers.get("content-type", "").startswith("application/http")
            yield {"offset": offset, "headers": headers} | _split_http_block(
                block, is_http
            )


def _read_bytes(stream: BinaryIO, length: int) -> bytes:
    """Read up to ``length`` bytes in chunks, so a corrupt length cannot allocate more memory than the data needs."""
    chunks = []
    while length > 0 and (chunk := stream.read(min(length, _BATCH_BYTES))):
        chunks.append(chunk)
        length -= len(chunk)
    return b"".join(chunks)


def _split_http_block(block: bytes, may_be_http: bool) -> Record:
    separator = (
        _END_OF_HTTP_HEAD.search(block)
        if may_be_http and block.startswith(b"HTTP/")
        else None
    )
    payload_start = separator.end() if separator else 0
    return {"http_head": block[:payload_start], "payload": block[payload_start:]}
