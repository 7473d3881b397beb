"""Predefined queries that simulate an operational procedure on a temporary warehouse and report the result.

Each takes a session and the source folder, and replays earlier runs using the extracts available at the time.
"""

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.domain import DEFAULT_WATERMARK, LAST_YEAR, MID_YEAR, PRESENT
from tillhouse.functions.dates import date_key
from tillhouse.functions.numbers import TOTAL_TYPE, fill_nulls_with_zero
from tillhouse.operators.sets import labelled_union, create_literal_df, union_all
from tillhouse.sources import Sources
from tillhouse.sources.schemas import ORDER_ITEMS, SHOP_TABLES
from tillhouse.sources.shop import open_shop
from tillhouse.storage.scratch import materialize
from tillhouse.warehouse import Warehouse, inspection
from tillhouse.warehouse.catalog import (
    BRONZE_MODELS,
    GOLD_MODELS,
    HISTORY_FACTS,
    MODELS,
    SILVER_MODELS,
    VERSION_FACTS,
    names,
)

# Three scheduled runs, mapping each run timestamp to its extract cutoff.
THREE_RUNS = {LAST_YEAR: LAST_YEAR, MID_YEAR: MID_YEAR, PRESENT: None}

# Tables derived from snapshots, for which incremental and full loads give the same result.
SNAPSHOT_BASED_TABLES = (
    *VERSION_FACTS,
    "mart_fulfillment_times",
    "mart_payment_summary",
    "mart_sales_performance_daily",
)
CONTROL_AMOUNT_COLUMNS = (
    "total_amount",
    "payment_amount",
    "gross_amount",
    "total_revenue",
)


def warehouse_first_run(spark: SparkSession, folder: str) -> DataFrame:
    """Run the initial load of all four layers and return the row count of each silver and gold table."""
    with Warehouse.on_trial(spark) as warehouse:
        warehouse.run(Sources.from_folder(spark, folder), PRESENT)
        return materialize(
            control_totals(warehouse, names([*SILVER_MODELS, *GOLD_MODELS])).drop(
                "amount"
            )
        )


def warehouse_incremental_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Load one warehouse three times and return the control totals of the snapshot-based tables after each run."""
    with Warehouse.on_trial(spark) as warehouse:
        totals = []
        for run_number, (run_time, cutoff) in enumerate(THREE_RUNS.items(), 1):
            warehouse.run(Sources.from_folder(spark, folder, cutoff), run_time)
            # Later runs do not modify these files, so the totals can be evaluated lazily at the end.
            totals.append(
                control_totals(warehouse, SNAPSHOT_BASED_TABLES).withColumn(
                    "run_number", F.lit(run_number)
                )
            )
        return materialize(
            union_all(totals).select("run_number", "table_name", "row_count", "amount")
        )


def warehouse_restart_after_stop(spark: SparkSession, folder: str) -> DataFrame:
    """Interrupt a run partway through silver, retry it, rerun it, and report orders and order versions per day."""
    sources = Sources.from_folder(spark, folder)
    with Warehouse.on_trial(spark) as warehouse:
        warehouse.run(Sources.from_folder(spark, folder, until=MID_YEAR), MID_YEAR)
        # The partial run leaves the current-state facts ahead of their history tables, and gold unchanged.
        warehouse.run(
            sources,
            PRESENT,
            tables=[
                *names(BRONZE_MODELS),
                "fact_orders",
                "fact_order_items",
                "fact_payments",
            ],
        )
        warehouse.run(sources, PRESENT)
        warehouse.run(sources, PRESENT)
        return materialize(_daily_orders_and_versions(warehouse))


def warehouse_full_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Fully refresh a loaded warehouse and count the remaining versions in the history facts by status."""
    with Warehouse.on_trial(spark) as warehouse:
        warehouse.run(Sources.from_folder(spark, folder, until=MID_YEAR), MID_YEAR)
        warehouse.full_refresh(Sources.from_folder(spark, folder), PRESENT)
        return materialize(_versions_by_status(warehouse))


def warehouse_storage_upkeep(
    spark: SparkSession, folder: str, grace: timedelta = timedelta(0)
) -> DataFrame:
    """Vacuum after two runs and report each table's row counts, unsorted rows, unreferenced files and bytes freed."""
    sorted_tables = [
        *(f"bronze_{table.name}" for table in SHOP_TABLES),
        *names(SILVER_MODELS),
    ]
    tables = [*sorted_tables, *names(GOLD_MODELS)]
    with Warehouse.on_trial(spark) as warehouse:
        warehouse.run(Sources.from_folder(spark, folder, until=MID_YEAR), MID_YEAR)
        warehouse.run(Sources.from_folder(spark, folder), PRESENT)
        report = materialize(inspection.row_counts(warehouse, tables, "rows_before"))
        bytes_freed = warehouse.free_storage(grace)
        for metrics in (
            inspection.row_counts(warehouse, tables, "rows_after"),
            inspection.unsorted_rows(warehouse, sorted_tables),
            inspection.dead_files(warehouse, tables),
            create_literal_df(
                spark,
                [(name, bytes_freed[name]) for name in tables],
                "table_name string, bytes_freed bigint",
            ),
        ):
            report = report.join(metrics, "table_name", "left")
        short_name = F.regexp_replace("table_name", "^bronze_", "")
        return materialize(
            report.select(_layer_column(), "*").withColumn("table_name", short_name)
        )


def dim_products_incremental(spark: SparkSession, folder: str) -> DataFrame:
    """Return shop products after two runs. The second upserts those whose product, category or supplier it loaded."""
    warehouse = Warehouse.temporary(spark)
    warehouse.run(
        Sources.shop_only(spark, folder, until=MID_YEAR), MID_YEAR, ["dim_products"]
    )
    warehouse.run(Sources.shop_only(spark, folder), PRESENT, ["dim_products"])
    return warehouse["dim_products"].drop(
        "product_sk", "_source_system", "sub_category_name"
    )


def daily_sales_backfill(
    spark: SparkSession, folder: str, year: int = 2024
) -> DataFrame:
    """Build the daily sales mart as of a year ago, backfill `year` from current data, and return the result."""
    warehouse = Warehouse.temporary(spark)
    mart = "mart_sales_performance_daily"
    warehouse.load_directly(
        Sources.shop_only(spark, folder, until=LAST_YEAR), LAST_YEAR, [mart]
    )
    warehouse.backfill_daily_sales(Sources.shop_only(spark, folder), PRESENT, year)
    return warehouse[mart].select(
        "date_id", "total_orders", "total_revenue", "_gold_loaded_at"
    )


def order_items_append_load(spark: SparkSession, folder: str) -> DataFrame:
    """Return the append-only order line log after three runs, including a retry of the second."""
    warehouse = Warehouse.temporary(spark)
    log_table = "bronze_order_line_log"
    for run_time in (LAST_YEAR, MID_YEAR, MID_YEAR, PRESENT):
        warehouse.run(
            Sources.shop_only(spark, folder, until=THREE_RUNS[run_time]),
            run_time,
            [log_table],
        )
    return warehouse[log_table].drop("extracted_at")


def shop_incremental_extract(
    spark: SparkSession, source: str, mark: datetime | None = MID_YEAR
) -> DataFrame:
    """Return order lines updated after a watermark, pushing the filter down to `source` (a folder or JDBC URL)."""
    lines = open_shop(spark, source, polled_at=PRESENT).current(
        ORDER_ITEMS, updated_after=mark or DEFAULT_WATERMARK
    )
    return lines.drop("extracted_at")


def control_totals(warehouse: Warehouse, tables: Sequence[str]) -> DataFrame:
    """Return each table's layer, row count and the sum of its main amount column, if it has one."""
    dfs = {name: warehouse[name] for name in tables}
    amounts = {
        name: df.select(inspection.main_amount(df, CONTROL_AMOUNT_COLUMNS))
        for name, df in dfs.items()
    }
    totals = inspection.per_table(
        amounts, row_count=F.count("*"), amount=F.sum("amount").cast(TOTAL_TYPE)
    )
    return totals.select(
        "table_name", _layer_column(), *fill_nulls_with_zero("row_count"), "amount"
    )


def _layer_column() -> Column:
    layer_map = F.create_map(
        *(
            F.lit(value)
            for name, model in MODELS.items()
            for value in (name, model.layer)
        )
    )
    return layer_map[F.col("table_name")].alias("layer")


def _daily_orders_and_versions(warehouse: Warehouse) -> DataFrame:
    version_counts = (
        warehouse["fact_orders_history"]
        .groupBy(date_key("valid_from").alias("date_id"))
        .agg(
            F.count("*").alias("order_versions"),
            F.sum("is_current_status").alias("open_versions"),
        )
    )
    daily_sales = warehouse["mart_sales_performance_daily"].join(
        version_counts, "date_id", "left"
    )
    return daily_sales.select(
        "date_id",
        "total_orders",
        "total_revenue",
        *fill_nulls_with_zero("order_versions", "open_versions"),
    )


def _versions_by_status(warehouse: Warehouse) -> DataFrame:
    def read_status_history(entity: str) -> DataFrame:
        status = F.col(f"{entity.removesuffix('s')}_status").alias("status")
        return warehouse[HISTORY_FACTS[entity]].select(
            status, "is_current_status", "valid_from"
        )

    return (
        labelled_union(
            "entity", {entity: read_status_history(entity) for entity in HISTORY_FACTS}
        )
        .groupBy("entity", "status")
        .agg(
            F.count("*").alias("versions"),
            F.sum("is_current_status").alias("open_versions"),
            F.min("valid_from").alias("first_valid_from"),
        )
    )
