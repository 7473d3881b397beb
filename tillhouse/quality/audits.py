"""Shop source audits: freshness, watermark coverage, row count reconciliation and referential integrity."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.domain import Tables
from tillhouse.functions.dates import (
    date_key,
    elapsed_seconds,
    seconds_to_hours,
    timestamp_literal,
)
from tillhouse.operators.sets import labelled_union, union_all
from tillhouse.operators.skew import (
    repartition_unless_skewed,
    copartition_by_key,
    build_hot_key_condition,
)
from tillhouse.plans.snapshots import get_open_versions
from tillhouse.quality.checks import ERROR, PASS, WARN, find_missing_references
from tillhouse.sources.schemas import (
    CUSTOMERS,
    EMPLOYEES,
    ORDER_ITEMS,
    ORDERS,
    PAYMENTS,
    PRODUCTS,
    RETURNS,
    SHIPMENTS,
    SHOP_TABLES,
    VERSIONED_TABLES,
    WAREHOUSES,
    ShopTable,
)
from tillhouse.sources.shop import ShopSource


@dataclass(frozen=True)
class FreshnessThreshold:
    """Warning and error thresholds, in hours, for the age of a column's latest value."""

    table: ShopTable
    column: str
    warn_after: int
    error_after: int


FRESHNESS_THRESHOLDS = (
    FreshnessThreshold(ORDERS, "order_date", warn_after=12, error_after=24),
    FreshnessThreshold(PAYMENTS, "payment_date", warn_after=12, error_after=24),
    FreshnessThreshold(SHIPMENTS, "shipment_date", warn_after=24, error_after=48),
    FreshnessThreshold(RETURNS, "return_date", warn_after=24, error_after=48),
    FreshnessThreshold(CUSTOMERS, "valid_from", warn_after=48, error_after=72),
    FreshnessThreshold(PRODUCTS, "valid_from", warn_after=48, error_after=72),
    FreshnessThreshold(EMPLOYEES, "hire_date", warn_after=30 * 24, error_after=60 * 24),
)

RECONCILED_TABLES = (ORDERS, PAYMENTS, ORDER_ITEMS, CUSTOMERS, PRODUCTS)

# Severity of a referential integrity violation for each (shop table, foreign key).
REFERENCE_SEVERITIES = {
    ("order_items", "order_id"): WARN,
    ("order_items", "product_id"): WARN,
    ("orders", "date_id"): WARN,
    ("payments", "order_id"): WARN,
    ("shipments", "order_id"): WARN,
    ("shipments", "warehouse_id"): ERROR,
    ("returns", "order_id"): ERROR,
    ("employees", "warehouse_id"): ERROR,
}


def check_freshness(
    shop: ShopSource,
    now: datetime,
    thresholds: Sequence[FreshnessThreshold] = FRESHNESS_THRESHOLDS,
) -> DataFrame:
    """Return the latest record's age and the freshness status per monitored table. Empty tables report an error."""
    age_hours = seconds_to_hours(
        elapsed_seconds(F.col("max_loaded_at"), timestamp_literal(now))
    )

    def evaluate_threshold(threshold: FreshnessThreshold) -> DataFrame:
        latest_df = shop.current(threshold.table).agg(
            F.max(threshold.column).cast("timestamp_ntz").alias("max_loaded_at")
        )
        status = (
            F.when(age_hours <= threshold.warn_after, PASS)
            .when(age_hours <= threshold.error_after, WARN)
            .otherwise(ERROR)
        )
        return latest_df.withColumns({"age_hours": age_hours, "status": status})

    return labelled_union(
        "source_table",
        {
            threshold.table.name: evaluate_threshold(threshold)
            for threshold in thresholds
        },
    )


def audit_watermark_coverage(shop: ShopSource, watermark: datetime) -> DataFrame:
    """Count, per table, how many records added or changed since the watermark an `updated_at` filter captures or misses."""
    updated_at = F.col("updated_at")
    watermark_ts = timestamp_literal(watermark)
    counts = [
        F.count("*").alias("pending_rows"),
        F.count_if(updated_at > watermark_ts).alias("taken_rows"),
        F.count_if(updated_at <= watermark_ts).alias("missed_late"),
        F.count_if(updated_at.isNull()).alias("missed_null"),
    ]
    return labelled_union(
        "source_table",
        {
            t.name: get_pending_records(shop, t, watermark).agg(*counts)
            for t in SHOP_TABLES
        },
    )


def get_pending_records(
    shop: ShopSource, table: ShopTable, watermark: datetime
) -> DataFrame:
    """Return current rows extracted after the watermark that are new or differ from their state at the watermark."""
    if table.key is None:
        return shop.extracts(table, after=watermark)
    extracted_at = F.col("extracted_at")
    states_df = (
        shop.extracts(table)
        .groupBy(table.key)
        .agg(
            F.max_by(
                F.struct(*table.values.names),
                F.when(extracted_at <= timestamp_literal(watermark), extracted_at),
            ).alias("known"),
            F.max_by(F.struct(*table.schema.names), extracted_at).alias("current"),
        )
    )
    comparison_df = states_df.select("known", "current.*")
    return comparison_df.filter(
        ~F.struct(*table.values.names).eqNullSafe(F.col("known"))
    ).drop("known")


def row_counts(
    shop: ShopSource,
    tables: Tables,
    source_tables: Sequence[ShopTable] = RECONCILED_TABLES,
) -> DataFrame:
    """Reconcile row counts between shop and bronze tables. Versioned bronze tables may have more rows than the source."""
    source_count = F.count_if(F.col("side") == "source")
    bronze_count = F.count_if(F.col("side") == "bronze")
    difference = source_count - bronze_count

    def compare_counts(table: ShopTable) -> DataFrame:
        dfs_by_side = {
            "source": shop.current(table).select(),
            "bronze": tables[f"bronze_{table.name}"].select(),
        }
        return labelled_union("side", dfs_by_side).agg(
            source_count.alias("source_count"),
            bronze_count.alias("bronze_count"),
            difference.alias("difference"),
            F.when(difference > 0 if table.tracked else difference != 0, ERROR)
            .otherwise(PASS)
            .alias("status"),
        )

    return labelled_union(
        "table_name", {table.name: compare_counts(table) for table in source_tables}
    )


def find_dangling_references(shop: ShopSource, tables: Tables) -> DataFrame:
    """Find bronze foreign keys (IDs and dates) with no parent row, reported using the shop's source names."""
    child_dfs = {
        table.name: get_open_versions(tables[f"bronze_{table.name}"])
        for table in VERSIONED_TABLES
    }
    child_dfs["orders"] = child_dfs["orders"].withColumn(
        "date_id", date_key("order_created_at")
    )
    lines_df = tables["bronze_order_items"].select("order_id", "product_id")
    child_dfs["order_items"] = repartition_unless_skewed(
        lines_df, "order_id"
    ).distinct()
    child_dfs["employees"] = tables["bronze_employees"]
    parent_dfs = {
        "order_id": shop.extracts(ORDERS).select("order_id"),
        "product_id": shop.extracts(PRODUCTS).select("product_id"),
        "warehouse_id": shop.extracts(WAREHOUSES).select("entity_id"),
        "date_id": tables["dim_date"].select("date_id"),
    }
    source_tables = {table.name: table for table in (*VERSIONED_TABLES, ORDER_ITEMS)}

    def prepare_join_inputs(model: str, column: str) -> list[DataFrame]:
        foreign_keys_df = child_dfs[model].select(column).dropna()
        parent_keys_df = parent_dfs[column].toDF(column)
        # Aggregation reduces the other foreign keys to a few values, but `order_id` cardinality is close to the row count.
        if column == "order_id":
            all_keys_df = (
                shop.extracts(source_tables[model])
                .select(column)
                .dropna()
                .union(parent_keys_df)
            )
            if build_hot_key_condition(all_keys_df, [column]) is None:
                return copartition_by_key(column, foreign_keys_df, parent_keys_df)
        return [foreign_keys_df, parent_keys_df]

    violation_dfs = [
        find_missing_references(*prepare_join_inputs(model, column)).select(
            F.lit(model).alias("model"),
            F.lit(column).alias("column_name"),
            F.col(column).cast("bigint").alias("missing_value"),
            "n_records",
            F.lit(severity).alias("severity"),
        )
        for (model, column), severity in REFERENCE_SEVERITIES.items()
    ]
    return union_all(violation_dfs)
