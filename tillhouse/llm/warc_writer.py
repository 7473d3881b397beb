"""Write web pages to WARC 1.1 archives with payload deduplication."""

import gzip
import re
from collections.abc import Iterator
from datetime import datetime
from urllib.parse import quote
from uuid import NAMESPACE_URL, uuid5

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.llm import raw_files
from tillhouse.llm.warc_reader import BLANK_LINE, base32_sha1
from tillhouse.operators.joins import skew_aware_join
from tillhouse.storage.scratch import Workspace

COMPRESSION_LEVEL = 3
# Standard WARC profile URI for a revisit record whose payload matches an earlier record's.
IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
HTTP_HEADER_TEMPLATE = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {}\r\n\r\n"
PLACEHOLDER_URL = "about:blank"


def write_archives(
    pages: DataFrame, output_dir: str, captured_at: datetime, min_revisit_bytes: int = 0
) -> int:
    """Write one record per (page_id, url, html) row, one archive per task, and return the record count.

    Payloads of at least `min_revisit_bytes` are deduplicated: the highest page id gets a response record and the rest
    get revisit records. Null ids sort lowest, and all rows tied for the highest id are responses. Null html becomes an
    empty payload, a null url becomes 'about:blank', and spaces and control characters in urls are percent-encoded.
    `captured_at` is in UTC. Other columns are ignored.
    """
    output_dir = raw_files.create_output_folder(pages.sparkSession, output_dir)
    date = captured_at.strftime("%Y-%m-%dT%H:%M:%SZ")

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        record_count = 0
        with raw_files.published_file(
            output_dir, raw_files.task_file_name(".warc.gz")
        ) as file:
            for batch in batches:
                for row in zip(*batch.columns, strict=True):
                    record = _serialize_record(date, *(value.as_py() for value in row))
                    file.write(gzip.compress(record, COMPRESSION_LEVEL, mtime=0))
                record_count += len(batch)
        yield pa.record_batch({"records": [record_count]})

    payload = F.coalesce("html", F.lit("")).cast("binary")
    hashed = pages.select(
        "page_id",
        "url",
        payload.alias("payload"),
        F.unhex(F.sha2(payload, 256)).alias("content"),
    )
    with Workspace(pages.sparkSession, "archives") as workspace:
        eligible = hashed.filter(F.length("payload") >= min_revisit_bytes)
        by_hash = eligible.groupBy("content").agg(
            F.max("page_id").alias("original"), F.count("*").alias("pages")
        )
        joined = skew_aware_join(
            hashed,
            workspace.store(by_hash.filter("pages > 1").drop("pages")),
            "content",
            "left",
        )
        records = joined.select(
            "page_id", "url", "payload", F.nullif("original", "page_id")
        )
        return (
            records.mapInArrow(write_partition, "records long")
            .agg(F.sum("records"))
            .first()[0]
            or 0
        )


def records_to_pages(records: DataFrame) -> DataFrame:
    """Convert WARC records back to pages. Revisits have null html but retain the payload size and digest."""
    headers = F.col("headers")
    is_revisit = F.col("record_type") == "revisit"
    declared_bytes = F.col("http_headers")["content-length"].cast("long")
    declared_digest = F.substring_index(headers["warc-payload-digest"], ":", -1)
    return records.select(
        headers["page-id"].cast("long").alias("page_id"),
        F.when(is_revisit, declared_bytes)
        .otherwise(F.length("payload"))
        .alias("payload_bytes"),
        F.when(is_revisit, declared_digest)
        .otherwise(F.col("payload_digest"))
        .alias("payload_digest"),
        "record_type",
        headers["refers-to-page-id"].cast("long").alias("refers_to"),
        headers["warc-target-uri"].alias("url"),
        F.when(~is_revisit, F.col("payload").cast("string")).alias("html"),
    )


def _serialize_record(
    date: str,
    page_id: int | None,
    url: str | None,
    payload: bytes,
    refers_to: int | None,
) -> bytes:
    digest = base32_sha1(payload)
    is_revisit = refers_to is not None
    block = HTTP_HEADER_TEMPLATE.format(len(payload)).encode() + (
        b"" if is_revisit else payload
    )
    headers = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": _record_id(page_id, digest),
        "WARC-Date": date,
        "WARC-Target-URI": re.sub(
            r"[\x00-\x20\x7f]", lambda match: quote(match[0]), url or PLACEHOLDER_URL
        ),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Page-ID": page_id,
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    if is_revisit:
        headers |= {
            "WARC-Profile": IDENTICAL_PAYLOAD_PROFILE,
            "WARC-Refers-To": _record_id(refers_to, digest),
            "Refers-To-Page-ID": refers_to,
        }
    lines = [
        "WARC/1.1",
        *(f"{name}: {value}" for name, value in headers.items() if value is not None),
    ]
    return "\r\n".join(lines).encode() + BLANK_LINE + block + BLANK_LINE


def _record_id(page_id: int | None, digest: str) -> str:
    """Build a deterministic record id, so a revisit can reference a response written by another task."""
    return f"<{uuid5(NAMESPACE_URL, f'{page_id}/{digest}').urn}>"
