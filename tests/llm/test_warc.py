"""Tests for reading and writing WARC archives. All pages and archive corruption are synthetic."""

import base64
import gzip
import hashlib
import io
import random
from datetime import datetime
from itertools import accumulate

import pytest

from tests.llm.corpus import EDGE_CASE_TEXTS, random_text, with_conflicting_columns
from tests.support import row_multiset, create_df
from tillhouse.llm.warc_reader import GZIP_MAGIC, Archive, Record, read_archives
from tillhouse.llm.warc_writer import records_to_pages, write_archives

PAGES_SCHEMA = "page_id bigint, url string, html string"
CAPTURED_AT = datetime(2025, 5, 1)


def make_gzip_member(block: bytes, level: int = 6) -> bytes:
    header = f"WARC/1.0\r\nWARC-Type: resource\r\nX-Note: folded\r\n line\r\ncontent-length: {len(block)}\r\n\r\n"
    return gzip.compress(header.encode() + block + b"\r\n\r\n", level)


def read_in_ranges(data: bytes, step: int) -> list[Record]:
    archive = Archive(io.BytesIO(data), len(data))
    return [
        record
        for start in range(0, len(data), step)
        for record in archive.records(start, min(start + step, len(data)))
    ]


def expected_pages(rows: list[tuple], min_revisit_bytes: int) -> list[tuple]:
    pages = []
    for page_id, _, html in rows:
        payload = (html or "").encode()
        original_id = max(
            {key for key, _, other_html in rows if (other_html or "") == (html or "")}
            - {None},
            default=None,
        )
        is_revisit = len(payload) >= min_revisit_bytes and original_id != page_id
        record_fields = (
            ("revisit", original_id, None)
            if is_revisit
            else ("response", None, html or "")
        )
        pages.append(
            (
                page_id,
                len(payload),
                base64.b32encode(hashlib.sha1(payload).digest()).decode(),
                *record_fields,
            )
        )
    return pages


@pytest.mark.parametrize(
    ("min_revisit_bytes", "range_bytes"), [(0, 5_000), (4, 1 << 20)]
)
def test_round_trip_preserves_edge_case_pages(
    spark, tmp_path, as_if_large, min_revisit_bytes, range_bytes
):
    rng = random.Random(0)
    folder = str(tmp_path / "with space")
    texts = [
        *EDGE_CASE_TEXTS,
        "a\r\n\r\nWARC/1.1\r\nContent-Length: 1\r\n\r\n",
        random_text(rng, 50_000),
        *["hot"] * 60,
    ]
    rows = [
        (key, f"https://example.com/{key}", text)
        for key, text in enumerate(texts * 2, -5)
    ]
    rows += [
        (None, None, "one"),
        (None, "", "only"),
        (500, "https://example.com/a b\r\nX: ü", "own"),
    ]
    rows += [rows[-4], rows[3]]
    pages_df = with_conflicting_columns(create_df(spark, PAGES_SCHEMA, rows))
    assert write_archives(pages_df, folder, CAPTURED_AT, min_revisit_bytes) == len(rows)
    result_df = records_to_pages(read_archives(spark, folder, range_bytes))
    assert row_multiset(result_df.drop("url")) == row_multiset(
        expected_pages(rows, min_revisit_bytes)
    )
    assert {("about:blank",), ("https://example.com/a%20b%0D%0AX:%20ü",)} < set(
        row_multiset(result_df.select("url"))
    )


def test_revisit_record_references_response_and_omits_payload(spark, tmp_path):
    write_archives(
        create_df(
            spark, PAGES_SCHEMA, [(1, "u", "<p>same</p>"), (2, "v", "<p>same</p>")]
        ),
        str(tmp_path),
        CAPTURED_AT,
    )
    response, revisit = (
        read_archives(spark, str(tmp_path)).orderBy("record_type").collect()
    )
    assert (
        revisit.headers["warc-refers-to"]
        == response.headers["warc-record-id"]
        != revisit.headers["warc-record-id"]
    )
    assert (
        b"".join(
            gzip.decompress(path.read_bytes()) for path in tmp_path.iterdir()
        ).count(b"<p>same</p>")
        == 1
    )
    with pytest.raises(FileExistsError):
        write_archives(create_df(spark, PAGES_SCHEMA, []), str(tmp_path), CAPTURED_AT)


def test_empty_input_produces_no_records(spark, tmp_path):
    assert (
        write_archives(create_df(spark, PAGES_SCHEMA, []), str(tmp_path), CAPTURED_AT)
        == 0
    )
    assert read_archives(spark, str(tmp_path)).isEmpty()


@pytest.mark.parametrize("step", [1, 2, 3, 97, 10_000])
def test_each_record_is_read_exactly_once_for_any_range_size(step):
    blocks = [b"", b"short", GZIP_MAGIC * 5, gzip.compress(b"no record"), b"last"]
    records = read_in_ranges(
        b"".join(make_gzip_member(block, level=0) for block in blocks), step
    )
    assert [record.block for record in records] == blocks
    assert records[0].headers["x-note"] == "folded line"


@pytest.mark.parametrize("step", [1_009, 40_000])
def test_archive_nested_in_payload_is_not_parsed_as_records(step):
    rng = random.Random(1)
    nested_members = [make_gzip_member(rng.randbytes(3_000)) for _ in range(60)]
    blocks = [b"first", b"".join(nested_members), b"".join(nested_members[:2]), b"last"]
    data = b"".join(make_gzip_member(block, level=0) for block in blocks)
    assert nested_members[30] in data
    assert [record.block for record in read_in_ranges(data, step)] == blocks


@pytest.mark.parametrize("step", [7_001, 50_000, 1 << 20])
def test_reader_reports_corrupt_records_and_continues(step):
    rng = random.Random(2)
    members = [make_gzip_member(rng.randbytes(20_000)) for _ in range(20)]
    members[8] = members[8][:5_000] + b"flipped" + members[8][5_007:]
    members[19] = members[19][:-3]
    records = read_in_ranges(b"".join(members), step)
    assert [record.end for record in records] == list(accumulate(map(len, members)))
    assert [
        index
        for index, record in enumerate(records)
        if record.as_row()["record_type"] == "damaged"
    ] == [8, 19]
