"""Tests for stateful warehouse runs: incremental loads, retries, full refreshes and backfills."""

import re
from collections import Counter
from dataclasses import replace
from datetime import datetime, timedelta
from decimal import Decimal
from hashlib import md5

import pytest
from pyspark.sql import functions as F

from tests.odd_sources import write_sources
from tests.support import SQL, assert_matches_sql, row_multiset, get_query_plan
from tillhouse.concurrency import run_concurrently
from tillhouse.domain import END_OF_TIME, LAST_YEAR, MID_YEAR, PRESENT
from tillhouse.sources import Sources
from tillhouse.warehouse import Warehouse
from tillhouse.warehouse.catalog import (
    BRONZE_MODELS,
    GOLD_MODELS,
    MODELS,
    SILVER_MODELS,
    SNAPSHOT_MODELS,
    names,
)
from tillhouse.warehouse.models import LAYERS, Run

DAY = timedelta(days=1)
DAILY_SALES = "mart_sales_performance_daily"


def order(
    order_id: int,
    status: str,
    extracted_at: datetime,
    placed: datetime = datetime(2024, 3, 1),
) -> dict:
    values = {
        "order_id": order_id,
        "order_date": placed,
        "status": status,
        "total_amount": Decimal(10),
    }
    return values | {"extracted_at": extracted_at}


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def folder(tmp_path) -> str:
    """Write sources where, after mid-year, order 1 is updated, 2 is re-extracted unchanged, and 3 and 4 are new."""
    orders = [
        order(1, "PENDING", MID_YEAR - DAY),
        order(2, "PENDING", MID_YEAR),
        order(1, "SHIPPED", MID_YEAR + DAY),
        order(2, "PENDING", MID_YEAR + DAY),
        order(3, "PENDING", MID_YEAR + DAY),
        order(4, "PENDING", MID_YEAR + DAY, placed=MID_YEAR),
    ]
    return write_sources(
        tmp_path / "sources", shop_orders=orders, grocery_orders=[{"order_id": 1}]
    )


def test_models_depend_only_on_upstream_layers():
    assert [
        len(layer)
        for layer in (SNAPSHOT_MODELS, BRONZE_MODELS, SILVER_MODELS, GOLD_MODELS)
    ] == [4, 17, 15, 8]
    for model in MODELS.values():
        assert all(
            LAYERS.index(MODELS[name].layer) < LAYERS.index(model.layer)
            for name in model.inputs
        )


def test_initial_load_matches_reference_sql(spark, warehouse, odd_folder):
    rows_written = warehouse.run(Sources.from_folder(spark, odd_folder), PRESENT)
    for model in (*SILVER_MODELS, *GOLD_MODELS):
        stored_df = warehouse[model.name]
        layout_columns = (
            ["natural_order_id"] if model.name == "fact_order_items" else []
        )
        assert_matches_sql(
            stored_df.drop(model.loaded_at, *layout_columns),
            SQL.statement(model.name),
            odd_folder,
        )
        assert row_multiset(stored_df.select(model.loaded_at)) == Counter(
            {(PRESENT,): rows_written[model.name]}
        )


def test_plans_avoid_slow_operators_and_shop_marts_prune_grocery_partition(
    spark, warehouse, odd_folder
):
    run = Run(Sources.from_folder(spark, odd_folder), PRESENT, warehouse)
    warehouse.run(
        run.sources,
        PRESENT,
        [name for name, model in MODELS.items() if model.layer != "gold"],
    )
    plans = {name: get_query_plan(model.build(run)) for name, model in MODELS.items()}
    slow_operators = ("CartesianProduct", "NestedLoop", "EvalPython")
    assert [
        name
        for name, plan in plans.items()
        if any(operator in plan for operator in slow_operators)
    ] == []
    for mart in ("mart_sales_by_category", "mart_return_by_product"):
        (scan,) = (
            node for node in plans[mart].split("\n\n") if "/fact_order_items/" in node
        )
        assert re.search(
            r"PartitionFilters: .*_source_system#\d+ = ecommerce_postgres", scan
        )


def test_incremental_silver_and_gold_match_rebuild_from_inputs(
    spark, warehouse, odd_folder
):
    for run_time, cutoff in (
        (LAST_YEAR, LAST_YEAR),
        (MID_YEAR, MID_YEAR),
        (PRESENT, None),
    ):
        warehouse.run(Sources.from_folder(spark, odd_folder, cutoff), run_time)
    run = Run(Sources.from_folder(spark, odd_folder), PRESENT, warehouse)

    def assert_matches_rebuild(name: str) -> None:
        model = MODELS[name]
        assert row_multiset(warehouse[name].drop(model.loaded_at)) == row_multiset(
            model.build(run).drop(model.loaded_at)
        ), name

    run_concurrently(
        spark, assert_matches_rebuild, names([*SILVER_MODELS, *GOLD_MODELS])
    )


def test_incremental_run_writes_only_changed_rows(spark, warehouse, folder):
    tables = ["fact_orders", "fact_orders_history"]
    warehouse.run(Sources.from_folder(spark, folder, MID_YEAR), MID_YEAR, tables)
    assert warehouse.run(Sources.from_folder(spark, folder), PRESENT, tables) == {
        "snapshot_orders": 4,
        "bronze_orders": 4,
        "bronze_grocery_orders": 0,
        "fact_orders": 3,
        "fact_orders_history": 4,
    }
    history_df = warehouse["fact_orders_history"].filter("natural_order_id < 3")
    assert row_multiset(
        history_df.select("natural_order_id", "valid_to", "_silver_loaded_at")
    ) == row_multiset(
        [
            (1, MID_YEAR + DAY, PRESENT),
            (1, END_OF_TIME, PRESENT),
            (2, END_OF_TIME, MID_YEAR),
        ]
    )
    for run_time in (PRESENT, PRESENT + DAY):
        assert set(
            warehouse.run(Sources.from_folder(spark, folder), run_time, tables).values()
        ) == {0}


@pytest.mark.parametrize(
    "retried_at", [PRESENT, PRESENT + DAY], ids=["same_run", "next_run"]
)
def test_silver_failure_leaves_gold_readable_and_retry_completes_run(
    spark, warehouse, folder, retried_at
):
    tables = ["fact_orders_history", DAILY_SALES]
    sources = Sources.from_folder(spark, folder)
    warehouse.run(Sources.from_folder(spark, folder, MID_YEAR), MID_YEAR, tables)

    def get_order_counts() -> tuple[int, int, int]:
        gold_order_count = warehouse[DAILY_SALES].agg(F.sum("total_orders")).first()[0]
        return (
            warehouse["fact_orders"].count(),
            warehouse["fact_orders_history"].count(),
            gold_order_count,
        )

    model = MODELS["fact_orders_history"]
    failing_filter = F.assert_true(F.col("order_id") != 3, "executor lost").isNull()
    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="executor lost"
    ):
        patch.setitem(
            MODELS,
            model.name,
            replace(model, plan=lambda df: model.plan(df.filter(failing_filter))),
        )
        warehouse.run(sources, PRESENT, tables)
    assert get_order_counts() == (5, 2, 2)

    rows_written = warehouse.run(sources, retried_at, tables)
    assert {name for name, row_count in rows_written.items() if row_count} == set(
        tables
    )
    assert get_order_counts() == (5, 5, 4)


def test_rebuild_recovers_late_arriving_rows_and_preserves_history(
    spark, warehouse, tmp_path
):
    customers = [
        {"customer_id": 1, "updated_at": MID_YEAR, "extracted_at": MID_YEAR},
        {
            "customer_id": 2,
            "updated_at": MID_YEAR - DAY,
            "extracted_at": MID_YEAR + DAY,
        },
    ]
    orders = [order(1, "PENDING", MID_YEAR), order(1, "SHIPPED", MID_YEAR + DAY)]
    folder = write_sources(
        tmp_path / "sources", shop_customers=customers, shop_orders=orders
    )
    tables = ["dim_customers", "fact_orders_history"]
    warehouse.run(Sources.from_folder(spark, folder, MID_YEAR), MID_YEAR, tables)
    warehouse.run(Sources.from_folder(spark, folder), PRESENT, tables)
    assert [warehouse[name].count() for name in tables] == [1, 2]
    warehouse.run(
        Sources.from_folder(spark, folder), PRESENT + DAY, tables, rebuild=True
    )
    assert [warehouse[name].count() for name in tables] == [2, 2]


def test_new_grocery_files_replace_old_rows_in_every_layer(
    spark, warehouse, folder, tmp_path
):
    sources = Sources.from_folder(spark, folder)
    warehouse.run(sources, MID_YEAR, ["fact_orders"])
    new_sources = Sources.from_folder(
        spark, write_sources(tmp_path / "new", grocery_orders=[{"order_id": 8}])
    )
    warehouse.run(
        replace(sources, grocery=new_sources.grocery), PRESENT, ["fact_orders"]
    )
    assert row_multiset(
        warehouse["fact_orders"].select("natural_order_id")
    ) == row_multiset(zip([1, 2, 3, 4, 8]))


def test_full_refresh_needs_no_snapshots_and_incremental_runs_resume_from_it(
    spark, warehouse, tmp_path
):
    orders = [
        order(1, "PENDING", LAST_YEAR),
        order(1, "SHIPPED", MID_YEAR - DAY),
        order(1, "DELIVERED", PRESENT),
    ]
    folder = write_sources(tmp_path / "sources", shop_orders=orders)
    warehouse.full_refresh(Sources.from_folder(spark, folder, MID_YEAR), MID_YEAR)
    warehouse.run(Sources.from_folder(spark, folder), PRESENT, ["fact_orders_history"])
    history_df = warehouse["fact_orders_history"].select(
        "order_status", "valid_from", "valid_to"
    )
    assert row_multiset(history_df) == row_multiset(
        [("SHIPPED", MID_YEAR, PRESENT), ("DELIVERED", PRESENT, END_OF_TIME)]
    )


def test_backfill_updates_only_target_year_and_is_idempotent(spark, warehouse, folder):
    warehouse.run(Sources.from_folder(spark, folder, MID_YEAR), MID_YEAR, [DAILY_SALES])
    for _ in range(2):
        assert (
            warehouse.backfill_daily_sales(
                Sources.from_folder(spark, folder), PRESENT, 2024
            )
            == 366
        )
        daily_sales_df = warehouse[DAILY_SALES]
        assert row_multiset(
            daily_sales_df.filter("total_orders > 0").select("date_id", "total_orders")
        ) == row_multiset([(20240301, 3)])
        assert row_multiset(daily_sales_df.select("_gold_loaded_at")) == Counter(
            {(PRESENT,): 366, (MID_YEAR,): 3653 - 366}
        )
    with pytest.raises(ValueError, match="calendar"):
        warehouse.backfill_daily_sales(
            Sources.from_folder(spark, folder), PRESENT, 2019
        )


def test_mart_is_written_in_sort_order(spark, warehouse, odd_folder):
    warehouse.load_with_inputs(
        Sources.from_folder(spark, odd_folder), PRESENT, ["mart_product_performance"]
    )
    files = sorted(warehouse["mart_product_performance"].inputFiles())
    keys = [
        row.product_sk for path in files for row in spark.read.parquet(path).collect()
    ]
    assert keys == sorted(keys)


def test_order_line_append_preserves_existing_files_and_is_idempotent(
    spark, warehouse, tmp_path
):
    order_items = [
        {"order_id": 1, "extracted_at": ts} for ts in (LAST_YEAR, LAST_YEAR, MID_YEAR)
    ]
    folder = write_sources(tmp_path / "sources", shop_order_items=order_items)
    log_table = "bronze_order_line_log"
    warehouse.run(Sources.from_folder(spark, folder, LAST_YEAR), LAST_YEAR, [log_table])
    files_before = set(warehouse[log_table].inputFiles())
    rows_written = [
        warehouse.run(Sources.from_folder(spark, folder), run_time, [log_table])
        for run_time in (MID_YEAR, MID_YEAR, PRESENT)
    ]
    assert rows_written == [{log_table: 1}, {log_table: 0}, {log_table: 0}]
    assert files_before < set(warehouse[log_table].inputFiles())
    assert row_multiset(
        warehouse[log_table].select("_bronze_loaded_at")
    ) == row_multiset(zip([LAST_YEAR, LAST_YEAR, MID_YEAR]))
