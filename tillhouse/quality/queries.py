"""Predefined data quality reports. Each takes a SparkSession and the folder of source tables.

The suites load a temporary warehouse and check its stored tables. The other reports list issues for source
owners to fix, so they read the sources directly and use source table and column names.
"""

from collections import defaultdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.domain import MID_YEAR, PRESENT
from tillhouse.functions.dates import date_from_key
from tillhouse.operators.sets import labelled_union, create_literal_df, union_all
from tillhouse.plans.bronze import COLUMN_RENAMES
from tillhouse.quality import audits, declared
from tillhouse.quality.checks import ERROR, PASS, NotEmpty, NotNull, UniqueCombination
from tillhouse.quality.intervals import (
    GAP_RULES,
    violates_range_rule,
    find_date_gaps,
    add_next_start,
)
from tillhouse.quality.suite import find_failing_values, run_checks
from tillhouse.sources import Sources
from tillhouse.sources.grocery import GroceryTables
from tillhouse.sources.schemas import (
    CUSTOMERS,
    ORDER_ITEMS,
    PRODUCTS,
    SHOP_TABLES,
    VERSIONED_TABLES,
    ShopTable,
)
from tillhouse.sources.shop import ShopExtracts
from tillhouse.warehouse import Preview, Warehouse
from tillhouse.warehouse.catalog import GOLD_MODELS, HISTORY_FACTS, MODELS, names
from tillhouse.warehouse.table_queries import build_two_run_warehouse

# Warehouse-to-source column name mapping, and the source id column of each table that has value rules.
SOURCE_COLUMN_NAMES = {
    new: old for renames in COLUMN_RENAMES.values() for old, new in renames.items()
} | {
    "supplier_email": "email",
    "supplier_phone": "phone",
}
SOURCE_ID_COLUMNS = {
    "fact_orders": "natural_order_id",
    "dim_products": "natural_product_id",
    "dim_warehouses": "natural_warehouse_id",
    "dim_employees": "natural_employee_id",
    "bronze_grocery_aisles": "shelf_id",
    "bronze_grocery_departments": "shelf_id",
}


def dq_full_suite_run(spark: SparkSession, folder: str) -> DataFrame:
    """Build the full warehouse and run every declared check. Return one row per check, with its layer."""
    sources = Sources.from_folder(spark, folder)
    with Warehouse.on_trial(spark) as warehouse:
        warehouse.run(sources, PRESENT)
        summary_df = run_checks(
            warehouse, declared.all_checks(PRESENT.date(), sources.shop)
        ).summary
    layers_df = create_literal_df(
        spark,
        [(name, model.layer) for name, model in MODELS.items()],
        "model string, layer string",
    )
    return summary_df.join(layers_df, "model").select("layer", *summary_df.columns)


def dq_grocery_suite(spark: SparkSession, folder: str) -> DataFrame:
    """Return the failure count and status of each content check on the six grocery bronze tables."""
    checks = declared.GROCERY_CONTENT_CHECKS
    with Warehouse.on_trial(spark) as warehouse:
        warehouse.run(
            Sources.from_folder(spark, folder),
            PRESENT,
            {check.model for check in checks},
        )
        return _map_to_source_names(
            run_checks(warehouse, checks).summary.drop("severity")
        )


def dq_order_facts_suite(spark: SparkSession, folder: str) -> DataFrame:
    """Return the severity, failure count and status of each check on the order and line-item fact tables."""
    required_tables = ["fact_order_items", "fact_orders", "dim_products", "dim_date"]
    with Warehouse.on_trial(spark) as warehouse:
        warehouse.load_directly(
            Sources.from_folder(spark, folder), PRESENT, required_tables
        )
        return run_checks(warehouse, declared.order_fact_checks(PRESENT.date())).summary


def dq_gold_suite(spark: SparkSession, folder: str) -> DataFrame:
    """Return the failure count and status of each check on the eight marts."""
    with Warehouse.on_trial(spark) as warehouse:
        warehouse.load_with_inputs(
            Sources.from_folder(spark, folder), PRESENT, names(GOLD_MODELS)
        )
        return run_checks(warehouse, declared.MART_CHECKS).summary.drop("severity")


def dq_source_row_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile the row counts of five shop tables with bronze after two runs to detect rows lost in loading."""
    warehouse = build_two_run_warehouse(
        spark, folder, [f"bronze_{table.name}" for table in audits.RECONCILED_TABLES]
    )
    return audits.row_counts(ShopExtracts(spark, folder), warehouse)


def dq_order_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Return shop orders whose total differs from their line-item sum by over 0.10. Only a warning in the suite."""
    return declared.TOTALS_MATCH_LINES.failing_rows(_shop(spark, folder))


def dq_returns_delivered(spark: SparkSession, folder: str) -> DataFrame:
    """Find returns for orders that have not been delivered."""
    return declared.RETURNS_WERE_DELIVERED.failing_rows(_shop(spark, folder))


def dq_date_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Find gaps in the date dimension and in the dates of orders, payments, shipments and returns."""
    tables = _shop(spark, folder)
    series_dfs = {"dim_date": tables["dim_date"]} | {
        table.name: tables[f"fact_{table.name}"] for table in VERSIONED_TABLES
    }
    date_keys_df = labelled_union(
        "series", {series: df.select("date_id") for series, df in series_dfs.items()}
    )
    return find_date_gaps(
        date_keys_df.select("series", date_from_key(F.col("date_id")).alias("date"))
    )


def dq_exclusive_ranges(spark: SparkSession, folder: str) -> DataFrame:
    """Count the validity ranges in each shop table and the failures under each of the three gap rules."""
    result_structs = [
        F.struct(
            F.lit(gaps).alias("gaps"),
            F.count("*").alias("ranges"),
            F.count_if(violates_range_rule("valid_from", "valid_to", gaps)).alias(
                "failures"
            ),
        )
        for gaps in GAP_RULES
    ]
    counts_by_model = {
        model: df.agg(F.array(*result_structs).alias("results"))
        for model, df in _load_validity_ranges(spark, folder).items()
    }
    return labelled_union("model", counts_by_model).select("model", F.inline("results"))


def dq_failing_ranges(
    spark: SparkSession, folder: str, gaps: str = "allowed"
) -> DataFrame:
    """Return the ranges that fail the given gap rule in `dq_exclusive_ranges`, each with its `next_start`."""
    return labelled_union("model", _load_validity_ranges(spark, folder)).filter(
        violates_range_rule("valid_from", "valid_to", gaps)
    )


def dq_not_null(spark: SparkSession, folder: str) -> DataFrame:
    """Count the nulls in each shop column that bronze requires. `dq_null_rows` lists the affected ids."""
    tables = _shop(spark, folder)

    def count_nulls(table: str) -> DataFrame:
        result_structs = [
            F.struct(
                F.lit(column).alias("column_name"),
                F.count_if(F.expr(check.violation)).alias("failures"),
            )
            for column, check in _not_null_checks(table).items()
        ]
        return tables[f"bronze_{table}"].agg(
            F.count("*").alias("rows_checked"),
            F.array(*result_structs).alias("results"),
        )

    counts_df = labelled_union(
        "model", {table: count_nulls(table) for table in declared.SHOP_REQUIRED_COLUMNS}
    )
    status = F.when(F.col("failures") == 0, PASS).otherwise(ERROR)
    results_df = counts_df.select("model", "rows_checked", F.inline("results"))
    return results_df.select(
        "model", "column_name", "rows_checked", "failures", status.alias("status")
    )


def dq_null_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ids with a null in a required column and their failing row counts. Line items use the order id."""
    tables = _shop(spark, folder)
    id_columns = {table.name: table.key or "order_id" for table in SHOP_TABLES}

    def find_nulls(table: str) -> DataFrame:
        null_columns = [
            F.when(F.expr(check.violation), column)
            for column, check in _not_null_checks(table).items()
        ]
        column_name = F.explode(F.array_compact(F.array(*null_columns))).alias(
            "column_name"
        )
        return tables[f"bronze_{table}"].select(
            column_name, F.col(id_columns[table]).alias("id")
        )

    failing_df = labelled_union(
        "model", {table: find_nulls(table) for table in declared.SHOP_REQUIRED_COLUMNS}
    )
    return failing_df.groupBy("model", "column_name", "id").agg(
        F.count("*").alias("n_records")
    )


def dq_unique(spark: SparkSession, folder: str) -> DataFrame:
    """Find duplicate emails and phone numbers among customers, suppliers or employees."""
    return _map_to_source_names(
        find_failing_values(_shop(spark, folder), declared.UNIQUE_CONTACT_CHECKS)
    )


def dq_unique_combination(spark: SparkSession, folder: str) -> DataFrame:
    """Find duplicate (order, product) pairs in the line items of either source."""
    line_item_tables = {
        "shop_order_items": ShopExtracts(spark, folder).extracts(ORDER_ITEMS),
        "grocery_order_products": GroceryTables(spark, folder).all_basket_lines(),
    }
    duplicates_by_model = {
        model: UniqueCombination(model, "order_id, product_id").failing_rows(
            line_item_tables
        )
        for model in line_item_tables
    }
    return labelled_union("model", duplicates_by_model)


def dq_accepted_values(spark: SparkSession, folder: str) -> DataFrame:
    """Return statuses and other shop codes that are not accepted values, with their row counts."""
    return _map_to_source_names(
        find_failing_values(_shop(spark, folder), declared.SHOP_CODE_CHECKS).drop(
            "severity"
        )
    )


def dq_relationships(spark: SparkSession, folder: str) -> DataFrame:
    """Find references to orders, products, warehouses and calendar dates that do not exist."""
    return audits.find_dangling_references(
        ShopExtracts(spark, folder), _shop(spark, folder)
    )


def dq_value_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ids with a negative amount, a future date, a capacity below the minimum or an empty name."""
    tables = Preview(Sources.from_folder(spark, folder), PRESENT)
    rules = declared.value_range_checks(PRESENT.date()) | {
        "aisle_name": NotEmpty("bronze_grocery_aisles", "name"),
        "department_name": NotEmpty("bronze_grocery_departments", "name"),
    }
    violations_by_model = defaultdict(list)
    for name, rule in rules.items():
        rule_struct = F.struct(
            F.lit(name).alias("rule"), F.lit(rule.severity).alias("severity")
        )
        violations_by_model[rule.model].append(
            F.when(F.expr(rule.violation), rule_struct)
        )
    failing_df = union_all(
        tables[model]
        .filter(F.coalesce(*violations).isNotNull())
        .select(
            F.col(SOURCE_ID_COLUMNS[model]).cast("bigint").alias("id"),
            F.inline(F.array_compact(F.array(*violations))),
        )
        for model, violations in violations_by_model.items()
    )
    return failing_df.select("rule", "id", "severity")


def source_freshness(spark: SparkSession, folder: str) -> DataFrame:
    """Compare the age of the latest record in each monitored shop table with its warning and error thresholds."""
    return audits.check_freshness(ShopExtracts(spark, folder), PRESENT)


def watermark_missed_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Count the changes since mid-year that an `updated_at` watermark captures, or misses as late or undated."""
    return audits.audit_watermark_coverage(ShopExtracts(spark, folder), MID_YEAR)


def _shop(spark: SparkSession, folder: str) -> Preview:
    return Preview(Sources.shop_only(spark, folder), PRESENT)


def _not_null_checks(table: str) -> dict[str, NotNull]:
    return {
        column: NotNull(*declared.get_bronze_column(table, column))
        for column in declared.SHOP_REQUIRED_COLUMNS[table]
    }


def _load_validity_ranges(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """Load the validity ranges of the four event logs, and of customers and products across all shop extracts."""
    tables = _shop(spark, folder)
    shop = ShopExtracts(spark, folder)
    bounds = ("valid_from", "valid_to")

    def load_ranges(table: ShopTable) -> DataFrame:
        extracts_df = shop.extracts(table).withColumnRenamed(table.key, "id")
        if table.tracked:
            ranges_df = tables[HISTORY_FACTS[table.name]].withColumnRenamed(
                f"natural_{table.key}", "id"
            )
        else:
            ranges_df = extracts_df.select("id", *bounds).distinct()
        return add_next_start(ranges_df, ["id"], *bounds, skewed_like=extracts_df)

    return {
        table.name: load_ranges(table)
        for table in (*VERSIONED_TABLES, CUSTOMERS, PRODUCTS)
    }


def _map_to_source_names(results_df: DataFrame) -> DataFrame:
    source_table = F.regexp_replace("model", "^(bronze_grocery|bronze|dim)_", "")
    return results_df.withColumn("model", source_table).replace(
        SOURCE_COLUMN_NAMES, subset="column_name"
    )
