import math
import random

import numpy as np
import pytest

from tests.llm.corpus import with_conflicting_columns
from tests.support import (
    SQL,
    assert_matches_sql,
    row_multiset,
    create_df,
    get_query_plan,
    settings,
)
from tillhouse.llm import queries, search

VECTORS_SCHEMA = "id bigint, weights array<bigint>"


def brute_force_top_k(
    rows: list[tuple], query_rows: list[tuple], k: int, skip_own_id: bool = True
) -> list[tuple]:
    results = []
    for query_id, query in query_rows:
        candidates = [row for row in rows if row[0] != query_id or not skip_own_id]
        ranked = sorted(
            (-sum(map(math.prod, zip(query, weights))), key)
            for key, weights in candidates
        )
        results += [
            (query_id, rank, key, -score)
            for rank, (score, key) in enumerate(ranked[:k], 1)
        ]
    return results


def build_single_segment(spark, rows: list[tuple]) -> search.Segment:
    (index_row,) = search.build_index(
        create_df(spark, VECTORS_SCHEMA, rows).coalesce(1), block_rows=10
    ).collect()
    return search.Segment.unpacked(index_row.block_rows, *map(np.array, index_row[:4]))


def test_nearest_vectors_matches_sql(spark, sample_folder):
    result_df = queries.nearest_vectors(spark, sample_folder)
    assert not {"CartesianProduct", "BroadcastNestedLoopJoin"} & set(
        get_query_plan(result_df).split()
    )
    assert_matches_sql(result_df, SQL.statement("nearest_vectors"), sample_folder)


@pytest.mark.parametrize(
    ("largest", "k", "skip_own_id"), [(1, 7, True), (300, 1, False), (2**29, 500, True)]
)
def test_top_k_matches_brute_force_with_ties_negatives_duplicates_and_ragged_vectors(
    spark, largest, k, skip_own_id
):
    rng = random.Random(k)
    rows = [
        (key, [rng.randint(-largest, largest) for _ in range(rng.randint(0, 6))])
        for key in range(-50, 250)
    ]
    rows += rows[:40]
    index = search.build_index(
        create_df(spark, VECTORS_SCHEMA, rows).repartition(5), block_rows=4
    )
    result_df = search.top_k(
        index, create_df(spark, VECTORS_SCHEMA, rows[:300:10] * 2), k, skip_own_id
    )
    assert row_multiset(result_df) == row_multiset(
        brute_force_top_k(rows, rows[:300:10], k, skip_own_id)
    )


def test_prunes_blocks_with_upper_bound_below_kth_score(spark):
    rows = [
        (key, [5 + key % 7 if term == key // 100 else 0 for term in range(20)])
        for key in range(2_000)
    ]
    segment = build_single_segment(spark, rows)
    (ids, scores), blocks_scored = segment.best(np.array(rows[750][1]), 3, None)
    assert list(zip(ids, scores, strict=True)) == [
        row[2:] for row in brute_force_top_k(rows, [rows[750]], 3, False)
    ]
    assert blocks_scored <= 10 < len(segment.maxima)


def test_scores_only_first_block_of_identical_vectors(spark):
    hits, blocks_scored = build_single_segment(
        spark, [(key, [3, -2]) for key in range(500)]
    ).best(np.array([3, -2]), 3, 1)
    assert (hits.ids.tolist(), hits.scores.tolist(), blocks_scored) == (
        [0, 2, 3],
        [13] * 3,
        1,
    )


@pytest.mark.parametrize(
    ("first_id", "weight", "best_ids", "blocks"),
    [
        (0, 4, [100, 101], 0),
        (200, 5, [100, 101], 0),
        (0, 5, [0, 1], 1),
        (200, 6, [200, 201], 1),
    ],
)
def test_hits_from_previous_segment_prune_next_segment(
    spark, first_id, weight, best_ids, blocks
):
    previous_hits, _ = build_single_segment(
        spark, [(100 + key, [5]) for key in range(100)]
    ).best(np.array([1]), 2, None)
    next_segment = build_single_segment(
        spark, [(first_id + key, [weight]) for key in range(100)]
    )
    hits, blocks_scored = next_segment.best(np.array([1]), 2, None, previous_hits)
    assert (hits.ids.tolist(), blocks_scored) == (best_ids, blocks)


def test_top_k_matches_brute_force_with_multiple_segments_and_query_batches_per_task(
    spark,
):
    rng = random.Random(4)
    rows = [
        (key, [rng.randint(-2, 2) * 2 ** (key % 3 * 13) for _ in range(3)])
        for key in range(400)
    ]
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}):
        index = search.build_index(
            create_df(spark, VECTORS_SCHEMA, sorted(rows, key=lambda row: row[0] % 3)),
            block_rows=2,
        )
        actual = row_multiset(
            search.top_k(index, create_df(spark, VECTORS_SCHEMA, rows[::4]), 5)
        )
    assert actual == row_multiset(brute_force_top_k(rows, rows[::4], 5))


def test_quantize_drops_invalid_vectors_and_floors_components(spark):
    rows = [
        (1, [0.5, -0.001]),
        (2, None),
        (3, [None, 1.0]),
        (4, [math.nan]),
        (5, [-math.inf]),
        (None, [1.0]),
        (6, []),
    ]
    vectors_df = with_conflicting_columns(
        create_df(spark, "vec int, embedding array<float>", rows)
    )
    assert sorted(search.quantize(vectors_df, "vec", "embedding", 256).collect()) == [
        (1, [128, -1]),
        (6, []),
    ]


def test_top_k_returns_no_rows_for_empty_input_or_self_match(spark):
    empty_df = create_df(spark, VECTORS_SCHEMA, [])
    single_row_df = create_df(spark, VECTORS_SCHEMA, [(1, [])])
    for vectors_df, query_df in (
        (empty_df, single_row_df),
        (single_row_df, empty_df),
        (single_row_df, single_row_df),
    ):
        assert search.top_k(search.build_index(vectors_df), query_df, 5).collect() == []


def test_top_k_raises_on_int64_score_overflow(spark):
    large_weights_df = create_df(spark, VECTORS_SCHEMA, [(1, [2**40]), (2, [2**40])])
    with pytest.raises(Exception, match="smaller scale"):
        search.top_k(
            search.build_index(large_weights_df), large_weights_df, 1
        ).collect()
