import random
from collections import Counter

import numpy as np
import pytest

from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    random_text,
    with_conflicting_columns,
    extract_words,
)
from tests.support import row_multiset, get_query_plan
from tillhouse.llm import chunking, passages, queries
from tillhouse.llm.documents import read_table


def brute_force_deduplicate(rows: list[tuple], width: int = 50) -> dict[int, list[str]]:
    """Return each document's words, excluding those covered by a previously seen window of `width` words."""
    seen_hashes, words_by_doc = set(), {}
    for doc_id, text in sorted(rows):
        words, duplicate_positions = extract_words(text), set()
        for start in range(len(words) - width + 1):
            window_hash = hash(tuple(words[start : start + width]))
            if window_hash in seen_hashes:
                duplicate_positions.update(range(start, start + width))
            seen_hashes.add(window_hash)
        words_by_doc[doc_id] = [
            word
            for position, word in enumerate(words)
            if position not in duplicate_positions
        ]
    return words_by_doc


def chunk_digests(text: str) -> Counter:
    normalized = chunking.evenly_spaced(text.encode())
    return Counter(
        chunking.hash_chunks(
            normalized, chunking.find_chunk_boundaries(normalized)[0]
        ).tolist()
    )


def test_vectorized_hash_matches_bytewise_rolling_hash():
    data = np.frombuffer(random.Random(0).randbytes(300), np.uint8)
    rolling_hash = 0
    expected = []
    for byte in data:
        rolling_hash = ((rolling_hash << 1) + int(chunking.GEAR_TABLE[byte])) % (
            1 << chunking.HASH_BITS
        )
        expected.append(rolling_hash)
    assert chunking.gear_hashes(data).tolist() == expected


def test_insertion_changes_only_nearby_chunks():
    words = random_text(random.Random(1), 3_000).split()
    before, after = (
        chunk_digests(" ".join(variant))
        for variant in (words, ["new", *words[:900], "word", *words[900:]])
    )
    assert 350 < before.total() < 500
    assert (before - after).total() <= 5


def test_query_matches_brute_force_within_one_percent(spark, sample_folder):
    rows = [
        tuple(row)
        for row in read_table(spark, sample_folder, "documents")
        .select("doc_id", "text")
        .collect()
    ]
    actual = queries.deduplicated_passages(spark, sample_folder).collect()
    expected = brute_force_deduplicate(rows)
    word_counts = {doc_id: len(extract_words(text)) for doc_id, text in rows}
    assert {
        row.doc_id: len(extract_words(row.text)) + row.removed_words for row in actual
    } == word_counts
    total_error = sum(
        abs(len(extract_words(row.text)) - len(expected[row.doc_id])) for row in actual
    )
    assert (
        total_error
        < 0.01 * sum(word_counts.values())
        < 0.2 * sum(row.removed_words for row in actual)
    )


def test_removes_duplicate_passages_exactly_and_keeps_short_repeats(spark, either_size):
    rng, rows = random.Random(2), []
    injected_passages = [
        random_text(rng, length)
        for length in (12, 30, 49, 49, 50, 50, 50, 51, 51, 52, 80, 400)
    ]
    for doc_id in range(300):
        parts = [
            rng.choice(injected_passages),
            rng.choice(injected_passages),
            injected_passages[4] if doc_id % 3 else "",
        ]
        text = " ".join(
            f"{part} u{doc_id}a{n} {random_text(rng, 20)} u{doc_id}b{n}"
            for n, part in enumerate(parts)
        )
        text += f" {rng.choice(injected_passages)}"
        rows.append((doc_id, text.replace(" ", "\n  ", rng.choice([0, 30]))))
    rows.append(
        (
            300,
            " ".join(
                f"{random_text(rng, 5_000)} v{n} {injected_passages[-1]} w{n}"
                for n in range(20)
            ),
        )
    )
    actual = passages.remove_duplicate_passages(
        documents(spark, rng.sample(rows, len(rows)))
    ).collect()
    assert {
        row.doc_id: extract_words(row.text) for row in actual
    } == brute_force_deduplicate(rows)


def test_removes_duplicates_when_edited_or_partial_copy_has_smallest_id(
    spark, either_size
):
    # Generate synthetic passages whose first copy is edited or truncated.
    rng, texts = random.Random(4), []
    for length in [*range(50, 66)] * 4:
        words = random_text(rng, length).split()
        edited = [*words[:2], "changed", *words[3:]]
        for copy in (rng.choice([edited, words[:30], words[20:]]), words, words, words):
            texts.append(" ".join([random_text(rng, 20), *copy, random_text(rng, 20)]))
    rows = list(enumerate(texts))
    actual = passages.remove_duplicate_passages(documents(spark, rows)).collect()
    assert {
        row.doc_id: extract_words(row.text) for row in actual
    } == brute_force_deduplicate(rows)


@pytest.mark.parametrize("width", [5, 50])
def test_deduplication_is_exact_when_chunk_boundaries_differ(spark, width):
    rng = random.Random(5)
    periodic_passages = [
        (random_text(rng, period).split() * 60)[:52] for period in [1, 2, 3, 4, 5] * 6
    ]
    injected_passages = periodic_passages + [
        rng.choices("abcdefgh", k=rng.randint(49, 53)) for _ in range(30)
    ]
    padding = [random_text(rng, rng.choice([0, 1, 2, 9, 30])) for _ in range(301)]
    rows = [
        (
            doc_id,
            " ".join(
                [padding[doc_id], *rng.choice(injected_passages), padding[doc_id + 1]]
            ),
        )
        for doc_id in range(300)
    ]
    actual = passages.remove_duplicate_passages(documents(spark, rows), width).collect()
    assert {
        row.doc_id: extract_words(row.text) for row in actual
    } == brute_force_deduplicate(rows, width)


def test_preserves_whitespace_and_first_occurrence(spark):
    passage = random_text(random.Random(3), 60)
    rows = [
        (None, passage),
        (2, f"Ü\n\n{passage} \tand\n more "),
        (3, f" head\t{passage}\n"),
    ]
    rows += [(1, passage)] * 2
    actual = passages.remove_duplicate_passages(documents(spark, rows)).collect()
    assert row_multiset(
        (row.doc_id, row.text, *map(tuple, row.removed)) for row in actual
    ) == row_multiset(
        [
            (None, "", (0, 60)),
            (2, "Ü\n\nand\n more ", (1, 60)),
            (3, " head", (1, 60)),
            (1, passage),
            (1, passage),
        ]
    )


def test_edge_case_rows_and_extra_columns_pass_through_unchanged(spark):
    docs = with_conflicting_columns(documents(spark, make_edge_case_rows()))
    unchanged_df = passages.remove_duplicate_passages(docs).filter("size(removed) = 0")
    assert get_query_plan(unchanged_df).count(") ArrowEvalPython") == 1
    assert row_multiset(unchanged_df.drop("removed")) == row_multiset(docs)
    assert passages.remove_duplicate_passages(documents(spark, [])).isEmpty()
