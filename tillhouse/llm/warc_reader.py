"""Splittable reader for gzipped WARC archives (ISO 28500) that store each record as a separate gzip member.

No index is needed. Each task scans its byte range for the gzip magic bytes, validates candidates by decoding them, and
reads every record that starts in the range, even if it ends beyond it. The result is independent of the split size.
"""

import base64
import hashlib
import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema

from tillhouse.llm import raw_files

RANGE_BYTES = 8 << 20
BATCH_BYTES = 8 << 20
READ_BYTES = 8 << 10
MAX_HEADER_BYTES = 1 << 20
GZIP_MAGIC = b"\x1f\x8b\x08"
BLANK_LINE = b"\r\n\r\n"
# Deflate stores incompressible data verbatim, so an archive nested in a payload can expose decodable gzip members.
# A stored block holds at most this many bytes, so a longer contiguous run of members cannot be nested.
MAX_COPIED_BYTES = 65_535

RECORDS_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
        "record_type": pa.string(),
        "headers": pa.map_(pa.string(), pa.string()),
        "http_headers": pa.map_(pa.string(), pa.string()),
        "payload": pa.binary(),
        "payload_digest": pa.string(),
    }
)


def read_archives(
    spark: SparkSession, path: str, range_bytes: int = RANGE_BYTES
) -> DataFrame:
    """Read the archives at `path` into one row per record, with the `offset` and `length` of its gzip member.

    Header names are lowercased. `payload` is the record's content block without any HTTP headers, and `payload_digest`
    is its base32 SHA-1. Corrupt data is never silently skipped: each byte range without a valid record produces
    a row of type 'damaged', and reading resumes after it. Empty files produce no rows.
    """

    def read_splits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, buffered_bytes = [], 0
        for split in chain.from_iterable(batch.to_pylist() for batch in batches):
            with raw_files.open_for_reading(split["path"]) as file:
                for record in Archive(file, split["file_bytes"]).records(
                    split["start"], split["end"]
                ):
                    rows.append({"path": split["path"], **record.as_row()})
                    buffered_bytes += len(record.block) + record.end - record.start
                    if buffered_bytes >= BATCH_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, RECORDS_SCHEMA)
                        rows, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(rows, RECORDS_SCHEMA)

    return raw_files.plan_byte_ranges(spark, path, range_bytes).mapInArrow(
        read_splits, from_arrow_schema(RECORDS_SCHEMA)
    )


def base32_sha1(content: bytes) -> str:
    return base64.b32encode(hashlib.sha1(content).digest()).decode()


@dataclass(frozen=True)
class Record:
    """A WARC record between byte offsets `start` and `end`. `headers` is None if the range is corrupt."""

    start: int
    end: int
    headers: dict[str, str] | None = None
    block: bytes = b""

    def as_row(self) -> dict:
        location = {"offset": self.start, "length": self.end - self.start}
        if self.headers is None:
            return location | {"record_type": "damaged"}
        raw_headers, payload = b"", self.block
        if self.headers.get("content-type", "").lower().startswith("application/http"):
            raw_headers, payload = [
                *re.split(rb"\r?\n\r?\n", self.block, maxsplit=1),
                b"",
            ][:2]
        return location | {
            "record_type": self.headers["warc-type"],
            "headers": self.headers,
            "http_headers": _parse_headers(raw_headers),
            "payload": payload,
            "payload_digest": base32_sha1(payload),
        }


class Archive:
    def __init__(self, file: BinaryIO, size: int):
        self._file, self._size = file, size

    def records(self, start: int, end: int) -> Iterator[Record]:
        """Yield records from the first validated gzip member in this split up to the first one after the split."""
        offset = self._next_proven(start, end) if start else 0
        if offset >= end:
            return
        while offset < end or not self._is_proven(offset):
            record = self._decode(offset) or Record(
                offset, self._next_proven(offset + 1, self._size)
            )
            yield record
            offset = record.end

    def _next_proven(self, start: int, end: int) -> int:
        """Return the offset of the first validated gzip member in [`start`, `end`), or `end` if there is none."""
        for chunk_start in range(start, end, READ_BYTES):
            self._file.seek(chunk_start)
            chunk = self._file.read(
                min(READ_BYTES, end - chunk_start) + len(GZIP_MAGIC) - 1
            )
            for candidate in re.finditer(GZIP_MAGIC, chunk):
                if self._is_proven(chunk_start + candidate.start()):
                    return chunk_start + candidate.start()
        return end

    def _is_proven(self, start: int) -> bool:
        """Check that records decode contiguously from `start` to EOF, or for too long to be nested in a payload."""
        offset = start
        while offset < self._size and offset - start <= MAX_COPIED_BYTES:
            if (record := self._decode(offset)) is None:
                return False
            offset = record.end
        return True

    def _decode(self, start: int) -> Record | None:
        """Decode the gzip member at `start`, stopping early on invalid headers.

        Return None unless it holds exactly one complete record and its checksum is valid.
        """
        self._file.seek(start)
        decompressor = zlib.decompressobj(wbits=31)
        content = bytearray()

        def decompress_chunk() -> bool:
            compressed = b"" if decompressor.eof else self._file.read(READ_BYTES)
            content.extend(decompressor.decompress(compressed))
            return bool(compressed)

        try:
            while (header_end := content.find(BLANK_LINE)) < 0:
                if (
                    not b"WARC/".startswith(content[:5])
                    or len(content) > MAX_HEADER_BYTES
                    or not decompress_chunk()
                ):
                    return None
            headers = _parse_headers(content[:header_end])
            block_start = header_end + len(BLANK_LINE)
            content_length = headers.get("content-length", "")
            if not (
                content.startswith(b"WARC/")
                and "warc-type" in headers
                and content_length.isdecimal()
            ):
                return None
            block_end = block_start + int(content_length)
            while not decompressor.eof:
                if len(content) > block_end + len(BLANK_LINE) or not decompress_chunk():
                    return None
        except zlib.error:
            return None
        if content[block_end:] != BLANK_LINE:
            return None
        end = self._file.tell() - len(decompressor.unused_data)
        return Record(start, end, headers, bytes(content[block_start:block_end]))


def _parse_headers(raw_headers: bytes) -> dict[str, str]:
    """Parse the header fields after the first line, keeping the last value of a repeated header."""
    lines = re.sub(r"\r?\n[ \t]+", " ", raw_headers.decode(errors="replace")).split(
        "\n"
    )[1:]
    return {
        name.lower(): value.strip(" \t\r")
        for name, _, value in (line.partition(":") for line in lines)
    }
