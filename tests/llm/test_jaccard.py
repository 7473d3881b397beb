import random
from fractions import Fraction
from itertools import chain, combinations

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import (
    documents,
    extract_lowercase_words,
    make_edge_case_rows,
    random_text,
    with_conflicting_columns,
)
from tests.support import SQL, assert_matches_sql, row_multiset
from tillhouse.llm import jaccard, queries
from tillhouse.llm.prefix_tree import Member, PrefixTree

RESULT_COLUMNS = ("doc_id", "n_shingles", "component_id", "n_links")


def brute_force_components(
    rows: list[tuple], width: int, threshold: Fraction
) -> list[tuple]:
    shingle_sets = [
        {
            tuple(words[start : start + width])
            for start in range(max(1, len(words) - width + 1))
            if words
        }
        for words in (extract_lowercase_words(text) for _, text in rows)
    ]
    components = [{i} for i in range(len(rows))]
    link_counts = [0] * len(rows)
    for (a, shingles_a), (b, shingles_b) in combinations(enumerate(shingle_sets), 2):
        if shingles_a and len(shingles_a & shingles_b) >= threshold * len(
            shingles_a | shingles_b
        ):
            link_counts[a] += 1
            link_counts[b] += 1
            if components[a] is not components[b]:
                components[a] |= components[b]
                for i in components[a]:
                    components[i] = components[a]
    component_ids = [
        min((rows[i][0] for i in component if rows[i][0] is not None), default=None)
        for component in components
    ]
    return list(
        zip(
            (doc_id for doc_id, _ in rows),
            map(len, shingle_sets),
            component_ids,
            link_counts,
            strict=True,
        )
    )


def apply_random_edits(rng: random.Random, text: str, num_edits: int) -> str:
    words = text.split()
    for _ in range(num_edits):
        position = rng.randrange(len(words))
        new_words = rng.choices(["x", "y", random_text(rng, 1)], k=rng.randint(0, 2))
        words[position : position + rng.randint(0, 1)] = new_words
    return " ".join(words)


def make_near_duplicates(seed: int) -> list[tuple]:
    """Generate texts by chaining random edits so that many pairs fall near any threshold.

    All clusters start from the same boilerplate prefix.
    """
    rng, texts = random.Random(seed), []
    for length in (8, 20, 40, 60, 90, 150):
        cluster = [f"a line on every page {random_text(rng, length)}"]
        for _ in range(35):
            cluster.append(
                apply_random_edits(rng, rng.choice(cluster), rng.randint(0, 2))
            )
        texts += [
            *cluster,
            cluster[0].upper().replace("Ü", "ü").replace(" ", "\n "),
            random_text(rng, length),
        ]
    return list(enumerate(rng.sample(texts, len(texts)), -20))


def test_query_matches_reference_sql(spark, sample_folder):
    result_df = queries.near_duplicate_groups(spark, sample_folder)
    assert_matches_sql(result_df, SQL.statement("near_duplicate_groups"), sample_folder)


@pytest.mark.parametrize(
    ("width", "threshold", "block_bits"),
    [
        (4, Fraction(85, 100), jaccard.BLOCK_BITS),
        (5, Fraction(4, 5), 2_000),
        (1, Fraction(3, 10), 20_000),
        (2, 1, 1),
    ],
)
def test_components_and_links_match_brute_force_for_any_block_size(
    spark, as_if_large, width, threshold, block_bits
):
    rows = make_near_duplicates(width) + make_edge_case_rows()
    rows += [(None, rows[0][1]), rows[1]]
    result_df = jaccard.find_near_duplicates(
        with_conflicting_columns(documents(spark, rows)), width, threshold, block_bits
    )
    assert row_multiset(result_df.select(*RESULT_COLUMNS)) == row_multiset(
        brute_force_components(rows, width, Fraction(threshold))
    )


@pytest.mark.parametrize(
    ("width", "threshold", "block_bits"),
    [(5, Fraction(4, 5), 100), (2, Fraction(9, 10), 30), (1, Fraction(3, 10), 200)],
)
def test_components_are_unchanged_without_link_counting(
    spark, as_if_large, width, threshold, block_bits
):
    rows = make_near_duplicates(width) + make_edge_case_rows()
    result_df = jaccard.find_near_duplicates(
        documents(spark, rows), width, threshold, block_bits, count_links=False
    )
    assert "n_links" not in result_df.columns
    assert row_multiset(result_df.select(*RESULT_COLUMNS[:3])) == row_multiset(
        row[:3] for row in brute_force_components(rows, width, threshold)
    )


def test_document_with_single_link_joins_large_component(spark):
    rng = random.Random(2)
    vocabulary = [f"w{i}" for i in range(100)]
    cluster = [rng.sample(vocabulary, 95) for _ in range(200)]
    borderline = [rng.sample(words, 76) for words in cluster[:20]]
    unmatched = [rng.sample(vocabulary, 70) for _ in range(5)]
    rows = list(
        enumerate(" ".join(words) for words in cluster + borderline + unmatched)
    )
    result_df = jaccard.find_near_duplicates(
        documents(spark, rows), words=1, block_bits=2_000, count_links=False
    )
    assert row_multiset(result_df.select("component_id")) == {(0,): 220} | {
        (doc_id,): 1 for doc_id in range(220, 225)
    }


def test_similarity_threshold_is_inclusive(spark):
    words = [f"w{i}" for i in range(20)]
    rows = [(1, " ".join(words)), (2, " ".join(words[:17])), (3, " ".join(words[4:]))]
    result_df = jaccard.find_near_duplicates(
        documents(spark, rows), words=1, threshold=0.85
    )
    assert row_multiset(result_df.select(*RESULT_COLUMNS)) == row_multiset(
        [(1, 20, 1, 1), (2, 17, 1, 1), (3, 16, 3, 0)]
    )


def test_handles_large_cluster_and_very_long_documents(spark):
    base_text, long_text = random_text(rng := random.Random(0), 100), random_text(
        rng, 60_000
    )
    rows = [
        (doc_id, f"{base_text} visitor{doc_id // 2}") for doc_id in range(6_000)
    ] + [(-1, long_text), (-2, apply_random_edits(rng, long_text, 300))]
    result_df = jaccard.find_near_duplicates(documents(spark, rows))
    assert row_multiset(result_df.select("component_id", "n_links")) == {
        (0, 5_999): 6_000,
        (-2, 1): 2,
    }


def test_keeps_one_document_per_group_and_preserves_columns(spark):
    text, other_text = random_text(rng := random.Random(1), 200), random_text(rng, 200)
    rows = [
        (5, text),
        (3, apply_random_edits(rng, text, 1)),
        (None, text),
        (8, other_text),
        (8, other_text),
        (1, None),
        (2, ""),
        (4, ""),
    ]
    docs = with_conflicting_columns(documents(spark, rows))
    assert row_multiset(jaccard.keep_one_per_group(docs)) == row_multiset(
        docs.filter("doc_id != 5").distinct()
    )


def test_empty_input_has_no_groups(spark):
    assert jaccard.find_near_duplicates(documents(spark, [])).isEmpty()


@settings(deadline=None, database=None, derandomize=True)
@given(
    st.lists(st.tuples(st.integers(0, 2**9), st.integers(0, 2)), max_size=25),
    st.fractions(Fraction(1, 10), 1, max_denominator=20),
    st.integers(0, 2**9),
)
def test_complementary_ngram_masks_find_each_pair_once(
    shingle_sets, threshold, owned_mask
):
    members = [
        Member(node, 1, max(1, bits.bit_count() + num_unique), bits)
        for node, (bits, num_unique) in enumerate(shingle_sets)
    ]
    tree = PrefixTree(members)
    assert sorted(tree.members, key=lambda member: member.node) == members
    for probe_index, probe in enumerate(tree.members):
        overlaps = [
            (candidate.size, (candidate.bits & probe.bits).bit_count())
            for candidate in tree.members[:probe_index]
        ]
        expected = [
            i
            for i, (size, overlap) in enumerate(overlaps)
            if overlap >= threshold * (probe.size + size - overlap)
        ]
        ranges = [
            match_range
            for mask in (owned_mask, ~owned_mask)
            for match_range in tree.partners(probe, threshold, mask, probe_index)
        ]
        assert sorted(chain(*ranges)) == expected


def test_length_bounds_accept_or_prune_entire_subtree():
    all_bits = (1 << 200) - 1
    tree = PrefixTree(
        [
            Member(missing_bit, 1, 200, all_bits ^ (1 << missing_bit))
            for missing_bit in range(1, 200)
        ]
    )
    for bits, expected in ((all_bits, [range(199)]), (all_bits >> 100, [])):
        assert (
            list(
                tree.partners(
                    Member(0, 1, 200, bits), Fraction(4, 5), owned=1, before=199
                )
            )
            == expected
        )
