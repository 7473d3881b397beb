"""Tests for partition sizing and shuffle behavior when tables span multiple files."""

import re
from collections import Counter

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tests.odd_sources import generate_edge_case_tables
from tests.support import (
    SQL,
    assert_matches_sql,
    row_multiset,
    create_df,
    get_query_plan,
    settings,
)
from tests.test_late_extracts import DAY, write_landing_files
from tillhouse.domain import LAST_YEAR, PRESENT
from tillhouse.quality.checks import Unique, UniqueCombination
from tillhouse.quality.queries import dq_relationships
from tillhouse.quality.suite import find_failing_values
from tillhouse.reports import grocery
from tillhouse.sources import Sources
from tillhouse.storage import layout
from tillhouse.storage.layout import MAX_OVERLAP, Layout
from tillhouse.storage.scratch import materialize, write_measured
from tillhouse.storage.table import Table
from tillhouse.warehouse import Preview, Warehouse, run_queries
from tillhouse.warehouse.catalog import MODELS
from tillhouse.warehouse.models import Run

# A few hundred rows span several tasks without reaching the target file size. No broadcast joins or hot keys.
FEW_ROWS_PER_TASK_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.tillhouse.skew.minBytes": "0",
    "spark.tillhouse.skew.taskRows": "100",
    "spark.tillhouse.storage.partBytes": "16000",
}
TEN_ROWS_PER_TASK_CONF = {"spark.tillhouse.skew.taskRows": "10"}
BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "10m"}


@pytest.fixture(autouse=True)
def few_rows_per_task(spark):
    with settings(spark, FEW_ROWS_PER_TASK_CONF):
        yield


@pytest.fixture
def written(monkeypatch) -> list[DataFrame]:
    """Capture every DataFrame written to a table."""
    written_dfs = []

    def capture_write(df, *args, **kwargs):
        written_dfs.append(df)
        return write_measured(df, *args, **kwargs)

    monkeypatch.setattr(layout, "write_measured", capture_write)
    return written_dfs


@pytest.fixture
def widened(spark, tmp_path) -> Table:
    """Create a 2,000-row table whose rows are much wider than those of its input."""
    table = Table(spark, str(tmp_path / "widened"), Layout("id", ["key"]))
    ids_df = materialize(spark.range(2_000, numPartitions=4))
    table.replace(ids_df.withColumn("key", F.md5(F.col("id").cast("string"))))
    return table


def get_shuffles(df: DataFrame) -> list[str]:
    """Return the plan description of each shuffle, including its columns and partitioning."""
    return [
        node for node in get_query_plan(df).split("\n\n") if ") Exchange\nInput" in node
    ]


def get_shuffle_partition_counts(key: str, df: DataFrame) -> list[int]:
    """Return the partition count of each shuffle that hash-partitions by `key` alone."""
    return [
        int(count)
        for count in re.findall(
            rf"hashpartitioning\({key}#\w+, (\d+)\)", get_query_plan(df)
        )
    ]


def test_files_are_sized_by_row_count_regardless_of_input_compression(widened):
    rows_per_file = Counter(row._file for row in widened.read_with_places().collect())
    assert rows_per_file.total() == 2_000 and max(rows_per_file.values()) <= 150


def test_compaction_skips_files_at_target_row_count(spark, widened):
    files_before = set(widened.read().inputFiles())
    widened.upsert(
        create_df(spark, "id bigint, key string", [(1_050, "changed")]), ["id"]
    )
    assert (
        len(files_before) == 20
        and len(files_before - set(widened.read().inputFiles())) == 1
    )


@pytest.mark.parametrize(
    "name",
    [
        "snapshot_orders",
        "fact_order_items",
        "fact_orders",
        "fact_payments",
        "fact_orders_history",
    ],
)
def test_table_write_uses_only_range_shuffles_without_surrogate_keys(
    spark, odd_folder, written, name
):
    sources = Sources.from_folder(spark, odd_folder)
    with Warehouse.on_trial(spark) as warehouse:
        warehouse.run(sources, PRESENT, [name])
        assert row_multiset(warehouse[name]) == row_multiset(
            Preview(sources, PRESENT)[name]
        )
        shuffles = get_shuffles(written[-1])
    assert any("rangepartitioning" in shuffle for shuffle in shuffles)
    assert [
        shuffle
        for shuffle in shuffles
        if "hashpartitioning" in shuffle or "_sk#" in shuffle
    ] == []


def test_multi_file_full_refresh_matches_reference_sql(spark, odd_folder):
    result_df = run_queries.warehouse_full_refresh(spark, odd_folder)
    assert_matches_sql(result_df, SQL.statement("warehouse_full_refresh"), odd_folder)


def test_upsert_shuffles_existing_rows_once(spark, widened, written):
    schema = "id bigint, key string"
    expected = dict(widened.read().collect())
    for value, deleted_id in (("first", 1), ("second", 2)):
        changes = dict.fromkeys([None, *range(0, 2_100, 7)], value)
        widened.upsert(
            create_df(spark, schema, changes.items()),
            ["id"],
            create_df(spark, schema, [(deleted_id, None)]),
        )
        expected |= changes
        del expected[deleted_id]
    assert row_multiset(widened.read()) == row_multiset(expected.items())
    assert len(get_shuffles(written[-1])) == 1


@pytest.mark.parametrize(
    "name",
    ["mart_product_performance", "mart_return_by_product", "mart_sales_by_category"],
)
def test_mart_does_not_shuffle_order_surrogate_keys(spark, odd_folder, name):
    shuffles = get_shuffles(
        Preview(Sources.from_folder(spark, odd_folder), PRESENT)[name]
    )
    assert (
        shuffles and [shuffle for shuffle in shuffles if "order_sk#" in shuffle] == []
    )


def test_order_item_join_partitions_scale_with_row_count(spark, odd_folder):
    tables = Preview(Sources.from_folder(spark, odd_folder), PRESENT)
    with settings(spark, TEN_ROWS_PER_TASK_CONF):
        sales_df = tables["mart_sales_by_category"]
    assert (
        max(get_shuffle_partition_counts("natural_order_id", sales_df))
        >= tables["bronze_order_items"].count() / 10
        > 4
    )
    assert_matches_sql(
        sales_df.drop("_gold_loaded_at"),
        SQL.statement("mart_sales_by_category"),
        odd_folder,
    )


def test_basket_aggregation_partitions_scale_with_row_count(spark, odd_folder):
    tables = Preview(Sources.from_folder(spark, odd_folder), PRESENT)
    with settings(spark, TEN_ROWS_PER_TASK_CONF):
        rates_df = grocery.reorder_rates(tables)
    assert (
        max(get_shuffle_partition_counts("order_id", rates_df))
        >= grocery.basket_lines(tables).count() / 10
        > 4
    )
    assert_matches_sql(rates_df, SQL.statement("grocery_reorder_rates"), odd_folder)


def test_order_foreign_key_check_partitions_scale_with_row_count(spark, odd_folder):
    with settings(spark, TEN_ROWS_PER_TASK_CONF):
        violations_df = dq_relationships(spark, odd_folder)
    order_count = spark.read.parquet(f"{odd_folder}/shop_orders.parquet").count()
    # Order items, payments, shipments and returns are each joined to orders.
    assert (
        order_count / 10 > 4
        and sum(
            num_partitions >= order_count / 10
            for num_partitions in get_shuffle_partition_counts(
                "order_id", violations_df
            )
        )
        >= 8
    )
    assert_matches_sql(violations_df, SQL.statement("dq_relationships"), odd_folder)


@pytest.mark.parametrize(
    ("joins", "count"), [(BROADCAST_CONF, 0), ({}, 1)], ids=["few_keys", "many_keys"]
)
def test_range_partitioned_upsert_rewrites_only_files_with_updated_or_deleted_rows(
    spark, widened, written, joins, count
):
    schema, expected = "id bigint, key string", dict(widened.read().collect())
    files_before = set(widened.read().inputFiles())
    for value, deleted_id in (("first", 1), ("second", 2)):
        changes = dict.fromkeys([None, 1_050, *range(2_000, 2_300)], value)
        changes_df = create_df(spark, schema, changes.items()).repartitionByRange(
            3, "id"
        )
        with settings(spark, joins):
            assert (
                widened.upsert(
                    changes_df,
                    ["id"],
                    create_df(spark, schema, [(deleted_id, None)]),
                    ranged=True,
                )
                == 302
            )
        expected |= changes
        del expected[deleted_id]
        assert len(get_shuffles(written[-1])) == count
    assert row_multiset(widened.read()) == row_multiset(expected.items())
    assert row_multiset(widened.read(only=spark.range(1_049, 1_051))) == row_multiset(
        (key, expected[key]) for key in (1_049, 1_050)
    )
    assert len(files_before - set(widened.read().inputFiles())) == 2
    rows_in_file_order = widened.read_with_places().orderBy("_file", "_place").collect()
    assert rows_in_file_order == sorted(
        rows_in_file_order, key=lambda row: (row._file, row.key)
    )


def test_large_incremental_load_matches_rebuild_without_shuffling_surrogate_keys(
    spark, odd_folder, written
):
    fact_tables = ["fact_order_items", "fact_orders", "fact_orders_history"]
    sources = Sources.from_folder(spark, odd_folder)
    with Warehouse.on_trial(spark) as warehouse:
        warehouse.run(
            Sources.from_folder(spark, odd_folder, LAST_YEAR), LAST_YEAR, fact_tables
        )
        written.clear()
        with settings(spark, BROADCAST_CONF):
            warehouse.run(sources, PRESENT, fact_tables)
            shuffles = [shuffle for df in written for shuffle in get_shuffles(df)]
        assert shuffles and [shuffle for shuffle in shuffles if "_sk#" in shuffle] == []
        for name in fact_tables:
            rebuilt_df = MODELS[name].build(Run(sources, PRESENT, warehouse))
            assert row_multiset(
                warehouse[name].drop("_silver_loaded_at")
            ) == row_multiset(rebuilt_df.drop("_silver_loaded_at"))


def test_history_after_large_late_extract_matches_single_load(spark, tmp_path):
    orders = generate_edge_case_tables(seed=7)["shop_orders"]
    sources = Sources.shop_only(spark, str(tmp_path))
    with Warehouse.on_trial(spark) as warehouse, settings(spark, BROADCAST_CONF):
        for batch_index in range(2):
            write_landing_files(
                tmp_path, str(batch_index), {"shop_orders": orders[batch_index::2]}
            )
            warehouse.run(sources, PRESENT + batch_index * DAY, ["fact_orders_history"])
        stored_df = warehouse["fact_orders_history"]
        single_load_df = Preview(sources, PRESENT)["fact_orders_history"]
        assert row_multiset(stored_df.drop("_silver_loaded_at")) == row_multiset(
            single_load_df.drop("_silver_loaded_at")
        )


def test_small_upserts_avoid_shuffle_until_file_overlap_limit(spark, widened, written):
    expected = dict(widened.read().collect())
    shuffle_counts = []
    with settings(spark, BROADCAST_CONF):
        for step in range(MAX_OVERLAP):
            changes = dict.fromkeys([50 + step, 1_050 + step, 1_950 - step], str(step))
            widened.upsert(
                create_df(spark, "id bigint, key string", changes.items()).coalesce(1),
                ["id"],
            )
            expected |= changes
            shuffle_counts.append(len(get_shuffles(written[-1])))
    assert shuffle_counts == [0] * (MAX_OVERLAP - 1) + [1]
    assert row_multiset(widened.read()) == row_multiset(expected.items())
    assert len(widened.read(only=spark.range(550, 551)).inputFiles()) == 1


def test_uniqueness_check_partitions_scale_with_row_count_unless_skewed(spark):
    rows = [(key % 1_999, "common" if key < 900 else str(key)) for key in range(2_000)]
    tables = {"rows": materialize(create_df(spark, "id bigint, code string", rows))}
    checks = [
        Unique("rows", "id"),
        Unique("rows", "code"),
        UniqueCombination("rows", "id, code"),
    ]
    with settings(spark, {"spark.tillhouse.skew.hotRows": "100"}):
        failures_df = find_failing_values(tables, checks)
        hot_key_failures_df = find_failing_values(tables, checks[1:2])
    assert (
        get_shuffle_partition_counts("value", failures_df) == [20]
        and get_shuffle_partition_counts("value", hot_key_failures_df) == []
    )
    assert row_multiset(
        failures_df.select("column_name", "value", "n_records")
    ) == row_multiset([("id", "0", 2), ("code", "common", 900)])


@pytest.mark.parametrize(
    ("name", "measure"),
    [
        ("mart_product_performance", "quantity"),
        ("mart_return_by_product", "quantity"),
        ("mart_sales_by_category", "quantity"),
        ("mart_order_returns_analysis", "amount"),
    ],
)
def test_mart_shuffles_largest_fact_table_without_surrogate_keys(
    spark, odd_folder, name, measure
):
    shuffles = get_shuffles(
        Preview(Sources.from_folder(spark, odd_folder), PRESENT)[name]
    )
    fact_shuffles = [
        shuffle
        for shuffle in shuffles
        if f"{measure}#" in shuffle and "return_sk#" not in shuffle
    ]
    assert (
        fact_shuffles
        and [shuffle for shuffle in fact_shuffles if "_sk#" in shuffle] == []
    )
