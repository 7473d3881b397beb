"""Tests for partial and late-arriving extracts, and for runs with out-of-order timestamps."""

import os
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.pandas.types import to_arrow_schema

from tests.odd_sources import write_sources
from tests.support import row_multiset
from tillhouse.domain import MID_YEAR, PRESENT
from tillhouse.sources import Sources
from tillhouse.sources.grocery import EmptyGrocerySource
from tillhouse.sources.schemas import ORDER_ITEMS, ORDERS, VERSIONED_TABLES
from tillhouse.sources.shop import ShopExport, ShopExtracts, get_live_schema
from tillhouse.warehouse import Warehouse
from tillhouse.warehouse.store import RunOutOfOrder

DAY = timedelta(days=1)


def write_landing_files(
    folder: Path,
    file_stem: str,
    tables: dict[str, list[dict]],
    age: timedelta = timedelta(0),
) -> None:
    """Write a Parquet file to each landing table. `age` backdates its mtime to simulate moving in an older file."""
    for table in (*VERSIONED_TABLES, ORDER_ITEMS):
        path = folder / f"shop_{table.name}.parquet" / f"{file_stem}.parquet"
        path.parent.mkdir(parents=True, exist_ok=True)
        pq.write_table(
            pa.Table.from_pylist(
                tables.get(f"shop_{table.name}", []), to_arrow_schema(table.schema)
            ),
            path,
        )
        os.utime(path, (0, path.stat().st_mtime - age.total_seconds()))


def order(order_id: int, status: str, day_offset: int) -> dict:
    return {
        "order_id": order_id,
        "status": status,
        "extracted_at": MID_YEAR + day_offset * DAY,
    }


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))


def test_late_correction_preserves_versions_from_discarded_extracts(
    spark, warehouse, tmp_path
):
    for batch_index, orders in enumerate(
        [[order(1, "A", 0), order(1, "C", 2)], [order(1, "B", 1)]]
    ):
        write_landing_files(
            folder := tmp_path / str(batch_index), "only", {"shop_orders": orders}
        )
        warehouse.run(
            Sources.shop_only(spark, str(folder)),
            PRESENT + batch_index * DAY,
            ["snapshot_orders"],
        )
    expected = [("A", MID_YEAR + DAY), ("B", MID_YEAR + 2 * DAY), ("C", None)]
    assert row_multiset(
        warehouse["snapshot_orders"].select("status", "valid_to")
    ) == row_multiset(expected)


def test_receipt_limits_late_row_scan_to_potentially_new_files(spark, tmp_path):
    shop = ShopExtracts(spark, str(tmp_path))

    def get_late_order_ids(receipt: dict) -> set[int]:
        return {
            row.order_id
            for row in shop.arrivals(ORDERS, receipt, mark=PRESENT).late.collect()
        }

    write_landing_files(
        tmp_path, "old", {"shop_orders": [order(1, "A", 0)]}, age=30 * DAY
    )
    write_landing_files(
        tmp_path,
        "recent",
        {"shop_orders": [order(2, "A", 0)]},
        age=timedelta(minutes=1),
    )
    receipt = shop.arrivals(ORDERS).receipt
    assert get_late_order_ids(receipt) == set()
    write_landing_files(tmp_path, "new", {"shop_orders": [order(3, "A", 0)]})
    assert get_late_order_ids(receipt) == {3}
    write_landing_files(tmp_path, "moved", {"shop_orders": [order(4, "A", 0)]}, age=DAY)
    assert get_late_order_ids(receipt) == {2, 3, 4}


def test_out_of_order_run_is_rejected_and_rewind_preserves_history(
    spark, warehouse, tmp_path
):
    sign_ups = enumerate([MID_YEAR, MID_YEAR + DAY])
    customers = [
        {"customer_id": key, "updated_at": timestamp, "extracted_at": timestamp}
        for key, timestamp in sign_ups
    ]
    orders = [order(1, "PENDING", -1), order(1, "SHIPPED", 0), order(1, "DELIVERED", 2)]
    folder = write_sources(
        tmp_path / "sources", shop_orders=orders, shop_customers=customers
    )
    tables = ["fact_orders_history", "dim_customers"]
    mid_year_sources = Sources.shop_only(spark, folder, MID_YEAR)
    warehouse.run(mid_year_sources, datetime(2052, 7, 1), tables)
    files_before = set(tmp_path.rglob("*"))
    for run_load in (warehouse.run, warehouse.full_refresh):
        with pytest.raises(RunOutOfOrder, match="2052"):
            run_load(Sources.shop_only(spark, folder), PRESENT)
    assert set(tmp_path.rglob("*")) == files_before
    warehouse.rewind(mid_year_sources, MID_YEAR)
    warehouse.run(Sources.shop_only(spark, folder), PRESENT, tables)
    assert row_multiset(
        warehouse["fact_orders_history"].select("order_status", "_silver_loaded_at")
    ) == row_multiset(
        [("PENDING", MID_YEAR), ("SHIPPED", PRESENT), ("DELIVERED", PRESENT)]
    )
    assert warehouse["dim_customers"].count() == 2


def test_rewind_resets_future_dated_versions_from_live_source(
    spark, warehouse, tmp_path
):
    def write_export(status: str, extracted_at: datetime) -> tuple[Sources, datetime]:
        orders = pa.Table.from_pylist(
            [{"order_id": 1, "status": status}],
            to_arrow_schema(get_live_schema(ORDERS)),
        )
        pq.write_table(orders, tmp_path / "orders.parquet")
        return (
            Sources(
                spark,
                ShopExport(spark, str(tmp_path), extracted_at),
                EmptyGrocerySource(spark),
            ),
            extracted_at,
        )

    for status, extracted_at in (
        ("A", MID_YEAR),
        ("B", datetime(2052, 7, 1)),
        ("C", datetime(2052, 7, 2)),
    ):
        warehouse.run(*write_export(status, extracted_at), ["bronze_orders"])
    warehouse.rewind(*write_export("C", MID_YEAR + DAY))
    warehouse.run(*write_export("D", PRESENT), ["bronze_orders"])
    assert row_multiset(
        warehouse["bronze_orders"].select("order_status", "valid_from", "valid_to")
    ) == row_multiset(
        [
            ("A", MID_YEAR, MID_YEAR + DAY),
            ("C", MID_YEAR + DAY, PRESENT),
            ("D", PRESENT, None),
        ]
    )
