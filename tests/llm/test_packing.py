import math
import os
import random
import zlib
from collections import defaultdict
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    make_edge_case_rows,
    random_text,
    with_conflicting_columns,
)
from tests.support import row_multiset, create_df
from tillhouse.llm import packing, queries, tokenizing
from tillhouse.llm.documents import read_table
from tillhouse.llm.tokenizing import Encoder, default_vocabulary_path


def expected_pieces(rows: list[tuple], capacity: int) -> list[tuple]:
    tokenizer = Tokenizer.from_file(default_vocabulary_path())
    pieces = []
    for doc_id, text in rows:
        token_ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4"
        )
        for piece_index, start in enumerate(range(0, len(token_ids), capacity)):
            piece_tokens = token_ids[start : start + capacity]
            pieces.append(
                (doc_id, piece_index, start, len(piece_tokens), piece_tokens.tobytes())
            )
    return pieces


def collect_validated_sequences(packed_rows: list, capacity: int) -> dict[int, list]:
    """Group pieces by sequence in offset order, asserting that each sequence is contiguous and within capacity."""
    pieces_by_sequence = defaultdict(list)
    for row in sorted(packed_rows, key=lambda row: row.offset):
        pieces_by_sequence[row.sequence_id].append(row)
    for rows in pieces_by_sequence.values():
        *offsets, total_length = accumulate((row.length for row in rows), initial=0)
        assert [row.offset for row in rows] == offsets and total_length <= capacity
    return pieces_by_sequence


def test_query_packs_all_tokens_with_near_optimal_sequence_count(spark, sample_folder):
    packed_rows = queries.packed_pieces(spark, sample_folder).collect()
    expected = expected_pieces(
        read_table(spark, sample_folder, "documents")
        .select("doc_id", "text")
        .collect(),
        2048,
    )
    assert row_multiset(row[:5] for row in packed_rows) == row_multiset(
        (*piece[:4], zlib.crc32(piece[4])) for piece in expected
    )
    assert len(collect_validated_sequences(packed_rows, 2048)) <= math.ceil(
        1.005 * sum(row.length for row in packed_rows) / 2048
    )


def test_edge_case_rows_round_trip_across_multiple_pools(spark):
    rng = random.Random(0)
    rows = (
        [(doc_id, random_text(rng, doc_id)) for doc_id in range(80)]
        + [(90, "a " * 63), (91, "a " * 64)]
        + make_edge_case_rows()
    )
    pieces_df = packing.split_into_pieces(
        with_conflicting_columns(documents(spark, rows)),
        default_vocabulary_path(),
        capacity=64,
    )
    packed_df = packing.pack(
        with_conflicting_columns(pieces_df), capacity=64, pool_pieces=50
    )
    packed_rows = packed_df.collect()
    assert row_multiset(row[:5] for row in packed_rows) == row_multiset(
        expected_pieces(rows, 64)
    )
    assert {(row.pool, row.number) for row in packed_rows} == {
        ("own pool", "own number")
    }
    expected = {
        sequence_id: (
            [row.doc_id for row in pieces],
            [row.length for row in pieces],
            b"".join(row.ids for row in pieces),
        )
        for sequence_id, pieces in collect_validated_sequences(packed_rows, 64).items()
    }
    assert {
        row.sequence_id: row[1:] for row in packing.build_sequences(packed_df).collect()
    } == expected


def test_best_two_fit_beats_greedy_by_swapping_smallest_item_for_two():
    lengths = [5, 4, 4, 3, 2, 2]
    assert [
        [lengths[item] for item in bin_items]
        for bin_items in packing.best_two_fit(lengths, 10)
    ] == [[5, 3, 2], [4, 4, 2]]


@settings(deadline=None, database=None, derandomize=True)
@given(st.lists(st.integers(1, 30), max_size=60))
def test_every_item_is_packed_once_and_at_most_one_bin_is_half_empty(lengths):
    bins = list(packing.best_two_fit(lengths, 30))
    bin_loads = [sum(lengths[item] for item in bin_items) for bin_items in bins]
    assert sorted(item for bin_items in bins for item in bin_items) == list(
        range(len(lengths))
    )
    assert (
        max(bin_loads, default=0) <= 30 and sum(load <= 15 for load in bin_loads) <= 1
    )


def test_handles_empty_input_and_rejects_oversized_piece(spark):
    assert packing.pack(
        packing.split_into_pieces(documents(spark, []), default_vocabulary_path())
    ).isEmpty()
    with pytest.raises(Exception, match="from 1 to 8"):
        packing.pack(create_df(spark, "length int", [(9,)]), capacity=8).collect()


@pytest.mark.parametrize("vocabulary", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_encoder_matches_tokenizer_even_when_cache_is_full(vocabulary, monkeypatch):
    monkeypatch.setattr(tokenizing, "REMEMBERED_WORDS", 150)
    path = os.path.join(os.environ["TOKENIZER_DIR"], vocabulary)
    rng = random.Random(1)
    encoder = Encoder(path)
    tokenizer = Tokenizer.from_file(path)
    for _ in range(4):
        texts = [
            *EDGE_CASE_TEXTS[:-1],
            "ΟΔΟΣ it 's it's ́a\x1c <|endoftext|> 12.5%",
            random_text(rng, 60),
        ]
        token_ids, offsets = encoder.encode(pa.array(texts), end_id=7)
        expected = [
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 7]
            for text in texts
        ]
        assert [
            token_ids[start:end].tolist() for start, end in pairwise(offsets)
        ] == expected
