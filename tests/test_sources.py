from datetime import date, timedelta
from decimal import Decimal

import pytest

from tests.odd_sources import EDGE_CASE_STRINGS, write_sources
from tests.support import row_multiset, create_df, get_query_plan
from tillhouse.domain import MID_YEAR, PRESENT
from tillhouse.quality.loads import load_and_profile_grocery
from tillhouse.sources import Sources
from tillhouse.sources.grocery import GroceryCsv
from tillhouse.sources.schemas import (
    CUSTOMERS,
    EMPLOYEES,
    GROCERY_SCHEMAS,
    ORDER_ITEMS,
    SHOP_TABLES,
)
from tillhouse.sources.shop import ShopExtracts, open_shop
from tillhouse.warehouse import Warehouse
from tillhouse.warehouse.catalog import names
from tillhouse.warehouse.run_queries import shop_incremental_extract

DAY = timedelta(days=1)
TICK = timedelta(microseconds=1)


def test_csv_round_trip_preserves_all_values(spark, tmp_path):
    names = [
        *EDGE_CASE_STRINGS,
        None,
        '"',
        '""',
        "\\",
        "\\N",
        "\n",
        "\r",
        "ends in\r",
        "#no comment",
        "\ufeffmark",
        "a\x00b",
    ]
    rows = [
        (product_id, name, None, 1) for product_id, name in enumerate(names)
    ] * 2 + [(None, None, None, None)]
    csv_source = GroceryCsv(spark, str(tmp_path))
    csv_source.write("products", create_df(spark, GROCERY_SCHEMAS["products"], rows))
    assert row_multiset(csv_source.read("products")) == row_multiset(rows)


@pytest.mark.parametrize("ending", ["\n", "\r\n"])
def test_reads_single_csv_file_with_configured_line_ending(spark, tmp_path, ending):
    (tmp_path / "aisles.csv").write_bytes(
        ending.join(["shelf_id,name", "1,tea", '2,"nuts, seeds"', ""]).encode()
    )
    assert row_multiset(
        GroceryCsv(spark, str(tmp_path), ending).read("aisles")
    ) == row_multiset([(1, "tea"), (2, "nuts, seeds")])


@pytest.mark.parametrize(
    "text",
    [
        "shelf_id,name\nseven,tea\n",
        "shelf_id,name\n1,tea,extra\n",
        "name,shelf_id\n1,2\n",
    ],
)
def test_csv_read_fails_on_schema_mismatch(spark, tmp_path, text):
    # These files are intentionally malformed.
    (tmp_path / "aisles.csv").write_text(text)
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        GroceryCsv(spark, str(tmp_path)).read("aisles").collect()


def test_dataset_fingerprint_changes_when_files_change(spark, tmp_path):
    csv_source = GroceryCsv(spark, str(tmp_path))
    (tmp_path / "aisles.csv").write_text("shelf_id,name\n")
    initial_fingerprint = csv_source.fingerprint("aisles")
    assert csv_source.fingerprint("aisles") == initial_fingerprint
    (tmp_path / "aisles.csv").write_text("shelf_id,name\n1,tea\n")
    assert csv_source.fingerprint("aisles") != initial_fingerprint


def test_load_profile_counts_rows_duplicates_nulls_and_characters(
    spark, tmp_path, caplog
):
    aisles = [
        {"shelf_id": key, "name": name, "kind": "aisle"}
        for key, name in [(1, "tèa"), (1, "tèa"), (2, None)]
    ]
    sources = Sources.from_folder(
        spark, write_sources(tmp_path, grocery_shelves=aisles)
    )
    profiles_df = load_and_profile_grocery(
        Warehouse(spark, str(tmp_path / "warehouse")), sources, PRESENT
    )
    assert row_multiset(profiles_df) == row_multiset(
        (name, *((3, 2, 1, 6) if name == "aisles" else (0,) * 4))
        for name in GROCERY_SCHEMAS
    )
    assert "bronze_grocery_orders is empty" in caplog.text


def test_watermark_applies_only_to_latest_record(spark, tmp_path, either_size):
    extracts = [
        (1, 1, MID_YEAR + DAY),
        (1, 2, None),
        (2, -1, MID_YEAR),
        (2, 3, MID_YEAR + TICK),
        (3, 1, MID_YEAR),
    ]
    rows = [
        {"customer_id": key, "extracted_at": MID_YEAR + days * DAY, "updated_at": ts}
        for key, days, ts in extracts
    ]
    shop = ShopExtracts(spark, write_sources(tmp_path, shop_customers=rows))
    assert row_multiset(
        shop.current(CUSTOMERS, updated_after=MID_YEAR).select("customer_id")
    ) == row_multiset([(2,)])
    assert shop.current(CUSTOMERS, updated_after=PRESENT).isEmpty()


def test_watermark_filter_is_pushed_down_to_parquet_scan(spark, odd_folder):
    plan = get_query_plan(shop_incremental_extract(spark, odd_folder, mark=None))
    assert "GreaterThan(updated_at,2000-01-01T00:00)" in plan
    assert "extracted_at" not in plan


class TestDatabase:
    """JDBC source tests against an in-memory Derby database, which ships with Spark and needs no server."""

    URL = "jdbc:derby:memory:shop;create=true"
    LINES = [
        (order_id, 7, 1, Decimal("2.50"), Decimal("2.50"), updated_at)
        for order_id in (None, -5, 1, 1, *range(2, 30), 900_000_000)
        for updated_at in (None, MID_YEAR, MID_YEAR + TICK)
    ]

    @pytest.fixture(scope="class", autouse=True)
    @classmethod
    def tables(cls, spark, tmp_path_factory):
        spark._jvm.System.setProperty(
            "derby.stream.error.file", str(tmp_path_factory.mktemp("derby") / "log")
        )
        create_df(spark, ORDER_ITEMS.schema[:-1], cls.LINES).coalesce(1).write.jdbc(
            cls.URL, "order_items"
        )
        employee_schema = "employee_id int, first_name string, last_name string, email string, hire_date date, warehouse_id int"
        # Synthetic employee record.
        employee = (
            3,
            "Ann",
            "Example",
            "ann@example.com",
            date(2024, 5, 1),
            2,
            MID_YEAR,
        )
        create_df(
            spark, f"{employee_schema}, updated_at timestamp_ntz", [employee]
        ).write.jdbc(cls.URL, "employees")

    def test_partitioned_read_pushes_down_filter_without_losing_or_duplicating_rows(
        self, spark
    ):
        order_items_df = shop_incremental_extract(spark, self.URL)
        assert row_multiset(order_items_df) == row_multiset(
            line for line in self.LINES if line[-1] == MID_YEAR + TICK
        )
        assert "*GreaterThan(updated_at,2025-07-01T00:00)" in get_query_plan(
            order_items_df
        )
        assert "numPartitions=8" in get_query_plan(order_items_df)

    def test_incremental_extract_is_empty_without_new_rows(self, spark):
        assert shop_incremental_extract(spark, self.URL, mark=PRESENT).isEmpty()

    def test_lookup_table_conforms_to_declared_schema(self, spark):
        employees_df = open_shop(spark, self.URL, PRESENT).extracts(
            EMPLOYEES, after=MID_YEAR
        )
        assert employees_df.schema.simpleString() == EMPLOYEES.schema.simpleString()
        assert employees_df.select(
            "entity_id", "name", "country", "extracted_at"
        ).first() == (3, "Example", None, PRESENT)
