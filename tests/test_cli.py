import shutil

import pytest

from tests.support import SQL, assert_matches_sql, expected_rows
from tillhouse.cli import REPORTS, main
from tillhouse.concurrency import run_concurrently
from tillhouse.domain import PRESENT
from tillhouse.sources.grocery import GroceryCsv, GroceryTables
from tillhouse.warehouse import Warehouse
from tillhouse.warehouse.catalog import SNAPSHOT_MODELS, names

AT_ARGS = ("--at", PRESENT.isoformat())


@pytest.fixture(scope="module")
def location(spark, odd_folder, tmp_path_factory) -> str:
    folder = str(tmp_path_factory.mktemp("warehouse"))
    assert (
        main(
            [
                "load",
                "--warehouse",
                folder,
                "--shop",
                odd_folder,
                "--grocery",
                odd_folder,
                *AT_ARGS,
            ],
            spark,
        )
        == 0
    )
    return folder


def test_sql_command_queries_stored_tables(spark, location, capsys):
    assert (
        main(
            [
                "sql",
                "--warehouse",
                location,
                "SELECT count(*) FROM mart_sales_performance_daily",
            ],
            spark,
        )
        == 0
    )
    assert "3653" in capsys.readouterr().out


def test_report_command_writes_full_result(spark, location, odd_folder, tmp_path):
    output_path = str(tmp_path / "report")
    assert (
        main(
            [
                "report",
                "status_transitions",
                "--warehouse",
                location,
                "--output",
                output_path,
            ],
            spark,
        )
        == 0
    )
    assert_matches_sql(
        spark.read.parquet(output_path),
        SQL.statement("order_status_transitions"),
        odd_folder,
    )


def test_every_report_runs_on_stored_tables(spark, location):
    results = run_concurrently(
        spark,
        lambda name: REPORTS[name](
            Warehouse(spark, location), PRESENT.date()
        ).collect(),
        REPORTS,
    )
    assert [name for name, rows in zip(REPORTS, results, strict=True) if not rows] == []


def test_check_command_sets_exit_code_and_stores_failing_rows(
    spark, location, tmp_path, capsys
):
    check_args = [
        "check",
        "--warehouse",
        location,
        *AT_ARGS,
        "--store-failures",
        str(tmp_path),
        "--tables",
    ]
    assert main([*check_args, "dim_date"], spark) == 0
    assert main([*check_args, "dim_warehouses"], spark) == 1
    assert "capacity" in capsys.readouterr().out
    assert [path.name for path in tmp_path.iterdir()] == ["dim_warehouses"]
    assert (tmp_path / "dim_warehouses" / "range_capacity").is_dir()


@pytest.mark.parametrize(("now", "status"), [("2020-01-01", 0), ("2040-01-01", 1)])
def test_freshness_command_exits_nonzero_for_stale_sources(
    spark, sample_folder, now, status
):
    assert main(["freshness", "--shop", sample_folder, "--at", now], spark) == status


def test_unused_command_lists_files_replaced_by_backfill_after_grace_period(
    spark, location, odd_folder, capsys
):
    assert (
        main(
            [
                "backfill",
                "2025",
                "--warehouse",
                location,
                "--shop",
                odd_folder,
                *AT_ARGS,
            ],
            spark,
        )
        == 0
    )
    for grace_period, expected_count in (("1", 0), ("0", 1)):
        assert (
            main(["unused", "--warehouse", location, "--grace", grace_period], spark)
            == 0
        )
        assert (
            capsys.readouterr().out.count("mart_sales_performance_daily/batches/")
            == expected_count
        )
    assert Warehouse(spark, location)["mart_sales_performance_daily"].count() == 3653


def test_load_command_exits_nonzero_for_out_of_order_run_or_failing_checks(
    spark, odd_folder, tmp_path
):
    common_args = ["--warehouse", str(tmp_path), "--shop", odd_folder, "--no-grocery"]
    load_args = ["load", *common_args, "--tables", "dim_warehouses"]
    assert main([*load_args, "--at", "2052-01-01"], spark) == 0
    assert main([*load_args, *AT_ARGS], spark) == 1
    assert main(["rewind", *common_args, *AT_ARGS], spark) == 0
    assert main([*load_args, *AT_ARGS], spark) == 0
    assert main([*load_args, *AT_ARGS, "--check"], spark) == 1


def test_load_command_accepts_layer_name(spark, odd_folder, tmp_path):
    source_args = ["--shop", odd_folder, "--no-grocery"]
    assert (
        main(
            [
                "load",
                "--warehouse",
                str(tmp_path),
                *source_args,
                "--tables",
                "snapshot",
                "dim_date",
            ],
            spark,
        )
        == 0
    )
    assert set(Warehouse(spark, str(tmp_path)).stored()) == {
        *names(SNAPSHOT_MODELS),
        "dim_date",
    }


def test_grocery_data_is_loaded_from_csv(spark, odd_folder, tmp_path):
    products_df = GroceryTables(spark, odd_folder).read("products")
    folder = str(tmp_path)
    GroceryCsv(spark, folder).write("products", products_df)
    source_args = ["--shop", odd_folder, "--grocery-csv", folder]
    assert (
        main(
            [
                "load",
                "--warehouse",
                folder,
                *source_args,
                "--tables",
                "bronze_grocery_products",
            ],
            spark,
        )
        == 0
    )
    assert (
        Warehouse(spark, folder)["bronze_grocery_products"].count()
        == products_df.count()
    )


def test_stream_command_processes_backlog_using_stored_categories(
    spark, location, odd_folder, tmp_path
):
    (tmp_path / "shop_order_items").mkdir()
    shutil.copy(f"{odd_folder}/shop_order_items.parquet", tmp_path / "shop_order_items")
    assert (
        main(
            [
                "stream",
                "category_revenue",
                "--warehouse",
                location,
                "--landing",
                str(tmp_path),
            ],
            spark,
        )
        == 0
    )
    output_path = str(tmp_path / "totals")
    assert (
        main(
            [
                "sql",
                "--warehouse",
                location,
                "--output",
                output_path,
                "TABLE stream_category_revenue",
            ],
            spark,
        )
        == 0
    )
    totals = spark.read.parquet(output_path).collect()
    assert sum(row.lines for row in totals) == len(
        expected_rows("order_items_append_load", odd_folder)
    )
    assert {row.category_name for row in totals} > {"Unknown"}
