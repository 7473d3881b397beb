import random
import zlib
from collections import Counter, defaultdict

import pytest
from pyspark.errors import AnalysisException

from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    random_text,
    with_conflicting_columns,
)
from tests.support import row_multiset, get_query_plan
from tillhouse.llm import queries
from tillhouse.llm.documents import read_table
from tillhouse.llm.sharding import (
    SlotMap,
    with_sharding_columns,
    with_positions,
    write_shards,
)


@pytest.fixture(scope="module")
def records(spark):
    rng = random.Random(0)
    return with_sharding_columns(
        documents(
            spark, [(key, random_text(rng, rng.randint(1, 60))) for key in range(3_000)]
        )
    )


def compute_shard_sizes(rows) -> Counter:
    shard_sizes = Counter()
    for row in rows:
        shard_sizes[row.shard] += row.size
    return shard_sizes


def assert_contiguous_positions(rows, column: str) -> None:
    positions_by_shard = defaultdict(list)
    for row in rows:
        positions_by_shard[row.shard].append(row[column])
    assert all(
        sorted(positions) == list(range(len(positions)))
        for positions in positions_by_shard.values()
    )


def test_shard_assignments_balances_sixteen_shards_and_colocates_duplicates(
    spark, sample_folder
):
    assignments_df = queries.shard_assignments(spark, sample_folder)
    rows = assignments_df.collect()
    texts = {
        row.doc_id: row.text.encode()
        for row in read_table(spark, sample_folder, "documents").collect()
    }
    assert row_multiset(row[:3] for row in rows) == row_multiset(
        (key, len(text) + 1, zlib.crc32(text)) for key, text in texts.items()
    )
    assert sorted(compute_shard_sizes(rows)) == list(range(16))
    assert max(compute_shard_sizes(rows).values()) < 1.01 * min(
        compute_shard_sizes(rows).values()
    )
    assert len({(texts[row.doc_id], row.shard) for row in rows}) == len(
        set(texts.values())
    )
    assert_contiguous_positions(rows, "slot")
    assert "Python" not in get_query_plan(assignments_df)


@pytest.mark.parametrize("shards", [7, 8, 9])
def test_rebalancing_equalizes_shard_sizes_with_near_minimal_data_movement(
    records, shards
):
    initial_map = SlotMap.plan(records, 8)
    rebalanced_map = initial_map.rebalanced(records, shards)
    before, after = (
        {row.doc_id: row for row in slot_map.assign(records).collect()}
        for slot_map in (initial_map, rebalanced_map)
    )
    moved_bytes = sum(
        row.size for key, row in after.items() if row.shard != before[key].shard
    )
    shard_sizes = compute_shard_sizes(after.values())
    assert (initial_map.version, rebalanced_map.version, sorted(shard_sizes)) == (
        1,
        2,
        list(range(shards)),
    )
    assert all(
        row.virtual_slot == before[key].virtual_slot for key, row in after.items()
    )
    assert max(shard_sizes.values()) < 1.02 * min(shard_sizes.values())
    assert moved_bytes <= 1.1 * shard_sizes.total() * abs(shards - 8) / max(shards, 8)


def test_saved_slot_map_versions_are_readable_and_immutable(spark, records, tmp_path):
    initial_map = SlotMap.plan(records, 2, slots=64)
    folder = str(tmp_path)
    rebalanced_map = initial_map.rebalanced(records, 3)
    for slot_map in (initial_map, rebalanced_map):
        slot_map.save(spark, folder)
    assert (SlotMap.load(spark, folder), SlotMap.load(spark, folder, 1)) == (
        rebalanced_map,
        initial_map,
    )
    with pytest.raises(AnalysisException, match="already exists"):
        rebalanced_map.save(spark, folder)
    with pytest.raises(KeyError):
        SlotMap.load(spark, folder, 3)


def test_hot_key_is_split_across_shards(spark):
    skewed_df = with_sharding_columns(
        documents(
            spark, [(key, "copy" if key % 2 else f"t{key:03x}") for key in range(4_000)]
        )
    )
    slot_map = SlotMap.plan(skewed_df, 8)
    assert len(slot_map.split_groups) == 1
    assert set(compute_shard_sizes(slot_map.assign(skewed_df).collect()).values()) == {
        2_500
    }


def test_smaller_groups_are_split_when_needed_to_balance_shards(spark):
    duplicates_df = with_sharding_columns(
        documents(spark, [(key, f"text {key % 5}") for key in range(2_000)])
    )
    assert SlotMap.plan(duplicates_df, 5).split_groups == ()
    assert set(
        compute_shard_sizes(
            SlotMap.plan(duplicates_df, 4).assign(duplicates_df).collect()
        ).values()
    ) == {3_500}


def test_edge_case_and_duplicate_rows_get_positions_and_preserve_columns(
    spark, tmp_path, either_size
):
    edge_case_df = with_sharding_columns(
        with_conflicting_columns(
            documents(spark, make_edge_case_rows() + [(7, "again")] * 90)
        )
    )
    assigned_df = SlotMap.plan(edge_case_df, 4).assign(edge_case_df)
    positioned_df = with_positions(assigned_df)
    assert row_multiset(positioned_df.select(edge_case_df.columns)) == row_multiset(
        edge_case_df
    )
    assert {
        row.size for row in positioned_df.filter("text IS NULL OR text = ''").collect()
    } == {1}
    assert_contiguous_positions(positioned_df.collect(), "position")
    write_shards(assigned_df, str(tmp_path / "shards"))
    assert row_multiset(
        spark.read.parquet(str(tmp_path / "shards")).select(assigned_df.columns)
    ) == row_multiset(assigned_df)


def test_empty_input_assigns_slots_round_robin(spark):
    empty_df = with_sharding_columns(documents(spark, []))
    slot_map = SlotMap.plan(empty_df, 3, slots=6)
    assert slot_map.owners == (0, 1, 2, 0, 1, 2)
    assert with_positions(slot_map.assign(empty_df)).isEmpty()
    with pytest.raises(ValueError, match="from 1 to 6"):
        slot_map.rebalanced(empty_df, 7)
