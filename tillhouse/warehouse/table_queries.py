"""Predefined queries that load one table into a temporary warehouse and return it as stored.

Each takes a session and the source folder. Snapshots, bronze tables and snapshot-based facts are loaded twice, as of
mid-year and the present, so that the result reflects an incremental load. Other silver tables get only an initial
load, and marts are built from stored silver tables. Only bronze results include the load timestamp.
"""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.domain import MID_YEAR, PRESENT
from tillhouse.operators.sets import labelled_union
from tillhouse.sources import Sources
from tillhouse.sources.schemas import LOOKUP_TABLES
from tillhouse.warehouse import Warehouse
from tillhouse.warehouse.catalog import MODELS


def snapshot_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Return the order history, with a new version whenever the status or total changes."""
    return _load_in_two_runs(spark, folder, "snapshot_orders")


def snapshot_payments(spark: SparkSession, folder: str) -> DataFrame:
    """Return the payment history, with a new version whenever the status or amount changes."""
    return _load_in_two_runs(spark, folder, "snapshot_payments")


def snapshot_shipments(spark: SparkSession, folder: str) -> DataFrame:
    """Return the shipment history, with a new version whenever the status, carrier or warehouse changes."""
    return _load_in_two_runs(spark, folder, "snapshot_shipments")


def snapshot_returns(spark: SparkSession, folder: str) -> DataFrame:
    """Return the history of returns, with a new version whenever the status or reason changes."""
    return _load_in_two_runs(spark, folder, "snapshot_returns")


def bronze_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Return order versions, each with the timestamp of the run that opened or closed it."""
    return _load_bronze(spark, folder, "bronze_orders")


def bronze_payments(spark: SparkSession, folder: str) -> DataFrame:
    """Return payment versions, each with the timestamp of the run that opened or closed it."""
    return _load_bronze(spark, folder, "bronze_payments")


def bronze_shipments(spark: SparkSession, folder: str) -> DataFrame:
    """Return shipment versions, each with the timestamp of the run that opened or closed it."""
    return _load_bronze(spark, folder, "bronze_shipments")


def bronze_returns(spark: SparkSession, folder: str) -> DataFrame:
    """Return versions of returns, each with the timestamp of the run that opened or closed it."""
    return _load_bronze(spark, folder, "bronze_returns")


def bronze_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per customer, upserted incrementally by watermark."""
    return _load_bronze(spark, folder, "bronze_customers")


def bronze_products(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per shop product, upserted incrementally by watermark."""
    return _load_bronze(spark, folder, "bronze_products")


def bronze_order_items(spark: SparkSession, folder: str) -> DataFrame:
    """Return order lines. Lines from the second run replace stored lines of the same order and product."""
    return _load_bronze(spark, folder, "bronze_order_items")


def bronze_lookups(spark: SparkSession, folder: str) -> DataFrame:
    """Return the union of categories, suppliers, warehouses and employees, each upserted by its own watermark."""
    tables = {lookup.name: f"bronze_{lookup.name}" for lookup in LOOKUP_TABLES}
    warehouse = build_two_run_warehouse(spark, folder, tables.values())
    return labelled_union(
        "entity", {entity: warehouse[name] for entity, name in tables.items()}
    )


def bronze_grocery_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Return the grocery orders. The second load overwrites the first."""
    return _load_grocery(spark, folder, "orders")["orders"]


def bronze_grocery_order_products(spark: SparkSession, folder: str) -> DataFrame:
    """Return the basket lines from the prior and train files. The second load overwrites the first."""
    tables = _load_grocery(
        spark, folder, "order_products_prior", "order_products_train"
    )
    return labelled_union(
        "file_set",
        {name.removeprefix("order_products_"): df for name, df in tables.items()},
    )


def bronze_grocery_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """Return the union of grocery products, aisles and departments. The second load overwrites the first."""
    tables = _load_grocery(spark, folder, "products", "aisles", "departments")
    null_foreign_keys = dict.fromkeys(
        ("aisle_id", "department_id"), F.lit(None).cast("bigint")
    )
    products = tables.pop("products").withColumnsRenamed(
        {"product_id": "source_id", "product_name": "name"}
    )
    lookups = {
        name: df.withColumnRenamed("shelf_id", "source_id").withColumns(
            null_foreign_keys
        )
        for name, df in tables.items()
    }
    return labelled_union("source_table", {"products": products} | lookups)


def dim_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Return shop customers and grocery users, with cleaned contact details and loyalty tiers."""
    return _load_silver(Sources.from_folder(spark, folder), "dim_customers")


def dim_products(spark: SparkSession, folder: str) -> DataFrame:
    """Return shop and grocery products with their category, sub-category and supplier names."""
    return _load_silver(Sources.from_folder(spark, folder), "dim_products")


def dim_suppliers(spark: SparkSession, folder: str) -> DataFrame:
    """Return suppliers with their contact details."""
    return _load_silver(Sources.shop_only(spark, folder), "dim_suppliers")


def dim_warehouses(spark: SparkSession, folder: str) -> DataFrame:
    """Return warehouses with their location and capacity."""
    return _load_silver(Sources.shop_only(spark, folder), "dim_warehouses")


def dim_employees(spark: SparkSession, folder: str) -> DataFrame:
    """Return employees with their warehouse key."""
    return _load_silver(Sources.shop_only(spark, folder), "dim_employees")


def fact_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Return the current state of every shop and grocery order."""
    return _load_in_two_runs(spark, folder, "fact_orders")


def fact_order_items(spark: SparkSession, folder: str) -> DataFrame:
    """Return quantities and prices per order and product, from shop order lines and grocery baskets."""
    return _load_silver(Sources.from_folder(spark, folder), "fact_order_items").drop(
        "natural_order_id"
    )


def fact_payments(spark: SparkSession, folder: str) -> DataFrame:
    """Return the current state of every payment."""
    return _load_in_two_runs(spark, folder, "fact_payments")


def fact_shipments(spark: SparkSession, folder: str) -> DataFrame:
    """Return the current state of every shipment."""
    return _load_in_two_runs(spark, folder, "fact_shipments")


def fact_returns(spark: SparkSession, folder: str) -> DataFrame:
    """Return the current state of every return."""
    return _load_in_two_runs(spark, folder, "fact_returns")


def fact_orders_history(spark: SparkSession, folder: str) -> DataFrame:
    """Return the event log of orders: every version with its validity interval."""
    return _load_in_two_runs(spark, folder, "fact_orders_history")


def fact_payment_history(spark: SparkSession, folder: str) -> DataFrame:
    """Return the event log of payments: every version with its validity interval."""
    return _load_in_two_runs(spark, folder, "fact_payment_history")


def fact_shipment_history(spark: SparkSession, folder: str) -> DataFrame:
    """Return the event log of shipments: every version with its validity interval."""
    return _load_in_two_runs(spark, folder, "fact_shipment_history")


def fact_returns_history(spark: SparkSession, folder: str) -> DataFrame:
    """Return the event log of returns: every version with its validity interval."""
    return _load_in_two_runs(spark, folder, "fact_returns_history")


def mart_customer_rfm(spark: SparkSession, folder: str) -> DataFrame:
    """Return shop customers segmented by recency, frequency and monetary value (RFM)."""
    return _load_mart(Sources.shop_only(spark, folder), "mart_customer_rfm")


def mart_fulfillment_times(spark: SparkSession, folder: str) -> DataFrame:
    """Return the hours between the milestones of each order, with the warehouse that shipped it."""
    return _load_mart(Sources.shop_only(spark, folder), "mart_fulfillment_times")


def mart_order_returns_analysis(spark: SparkSession, folder: str) -> DataFrame:
    """Return all returns, joined to their original order and the customer's loyalty tier."""
    return _load_mart(Sources.shop_only(spark, folder), "mart_order_returns_analysis")


def mart_payment_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Return payment volume, amounts, and success, failure and refund rates per day and method."""
    return _load_mart(Sources.shop_only(spark, folder), "mart_payment_summary")


def mart_product_performance(spark: SparkSession, folder: str) -> DataFrame:
    """Return all-time units, revenue and returns for every shop and grocery product."""
    return _load_mart(Sources.from_folder(spark, folder), "mart_product_performance")


def mart_return_by_product(spark: SparkSession, folder: str) -> DataFrame:
    """Return each shop product's return rate and most common return reason."""
    return _load_mart(Sources.shop_only(spark, folder), "mart_return_by_product")


def mart_sales_by_category(spark: SparkSession, folder: str) -> DataFrame:
    """Return monthly orders, units, revenue and returns per product category."""
    return _load_mart(Sources.shop_only(spark, folder), "mart_sales_by_category")


def mart_sales_performance_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Return shop orders, revenue and average order value for every calendar day."""
    return _load_mart(Sources.shop_only(spark, folder), "mart_sales_performance_daily")


def order_accumulating_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """Return one wide row per shop order, with the totals of its lines, payments, shipments and returns."""
    return _load_wide_table(
        Sources.shop_only(spark, folder), "order_accumulating_snapshot"
    )


def order_lines_as_sold(spark: SparkSession, folder: str) -> DataFrame:
    """Return one wide row per order line, with the product price and customer tier as of the order time."""
    return _load_wide_table(Sources.shop_only(spark, folder), "order_lines_as_sold")


def build_two_run_warehouse(
    spark: SparkSession, folder: str, tables: Iterable[str], rebuild: bool = False
) -> Warehouse:
    """Build a temporary warehouse in two runs: one on shop data as of mid-year, then one on current data."""
    warehouse = Warehouse.temporary(spark)
    tables = list(tables)
    warehouse.run(Sources.from_folder(spark, folder, until=MID_YEAR), MID_YEAR, tables)
    warehouse.run(Sources.from_folder(spark, folder), PRESENT, tables, rebuild)
    return warehouse


def _load_in_two_runs(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return _read_without_load_timestamp(
        build_two_run_warehouse(spark, folder, [name]), name
    )


def _load_bronze(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return build_two_run_warehouse(spark, folder, [name])[name]


def _load_grocery(
    spark: SparkSession, folder: str, *data_sets: str
) -> dict[str, DataFrame]:
    tables = {data_set: f"bronze_grocery_{data_set}" for data_set in data_sets}
    warehouse = build_two_run_warehouse(spark, folder, tables.values(), rebuild=True)
    return {data_set: warehouse[name] for data_set, name in tables.items()}


def _load_silver(sources: Sources, name: str) -> DataFrame:
    warehouse = Warehouse.temporary(sources.spark)
    warehouse.run(sources, PRESENT, [name])
    return _read_without_load_timestamp(warehouse, name)


def _load_mart(sources: Sources, name: str) -> DataFrame:
    warehouse = Warehouse.temporary(sources.spark)
    warehouse.load_with_inputs(sources, PRESENT, [name])
    return _read_without_load_timestamp(warehouse, name)


def _load_wide_table(sources: Sources, name: str) -> DataFrame:
    warehouse = Warehouse.temporary(sources.spark)
    warehouse.load_directly(sources, PRESENT, [name])
    return _read_without_load_timestamp(warehouse, name)


def _read_without_load_timestamp(warehouse: Warehouse, name: str) -> DataFrame:
    return warehouse[name].drop(MODELS[name].loaded_at)
