"""Silver fact tables, built from bronze tables.

Each versioned shop table produces two facts: current state (open versions) and history (all versions).
Surrogate keys are hashed without joining to the dimensions, so late-arriving dimension rows do not affect the facts.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.domain import END_OF_TIME, GROCERY_SOURCE, NOT_APPLICABLE, SHOP_SOURCE
from tillhouse.functions.dates import date_key, timestamp_literal
from tillhouse.functions.keys import surrogate_key
from tillhouse.functions.numbers import AMOUNT_TYPE
from tillhouse.plans.snapshots import get_open_versions


def orders(shop_orders: DataFrame, grocery_orders: DataFrame) -> DataFrame:
    """Build the order fact from both sources. Grocery orders get placeholders for their missing date, status and amount."""
    shop_df = get_open_versions(shop_orders).select(
        *_surrogate_keys("order"),
        "_source_system",
        *_natural_ids("order"),
        *_surrogate_keys("customer"),
        date_key("order_created_at").alias("date_id"),
        *_trim_columns("order_status"),
        "total_amount",
    )
    grocery_keys_df = grocery_orders.select("order_id", "user_id").distinct()
    grocery_df = grocery_keys_df.select(
        *_surrogate_keys("order", source=GROCERY_SOURCE),
        F.lit(GROCERY_SOURCE).alias("_source_system"),
        *_natural_ids("order"),
        surrogate_key(GROCERY_SOURCE, "user_id").alias("customer_sk"),
        F.lit(0).alias("date_id"),
        F.lit(NOT_APPLICABLE).alias("order_status"),
        F.lit(0).cast(AMOUNT_TYPE).alias("total_amount"),
    )
    return shop_df.unionByName(grocery_df)


def order_items(
    shop_lines: DataFrame,
    prior_lines: DataFrame,
    train_lines: DataFrame,
    partitioned: Callable[..., DataFrame] | None = None,
) -> DataFrame:
    """Build the order item fact with one row per source, order and product.

    Grocery lines have no price, and duplicates collapse to a single row with quantity 1.
    If given, `partitioned` is called with the lines and the grouping keys. The result preserves its partitioning.
    """
    grocery_lines_df = prior_lines.unionByName(train_lines)
    group_keys = ("in_shop", "order_id", "product_id")
    lines_df = shop_lines.unionByName(grocery_lines_df, allowMissingColumns=True)
    lines_df = lines_df.withColumn("in_shop", F.col("_source_system") == SHOP_SOURCE)
    if partitioned:
        lines_df = partitioned(lines_df, *group_keys)
    items_df = lines_df.groupBy(*group_keys).agg(
        *line_aggregates(),
        F.max("add_to_cart_order").alias("add_to_cart_order"),
        F.max("reordered").alias("is_reordered"),
    )
    # Restore the source name from the boolean flag that replaces it during the shuffle.
    source = F.when(F.col("in_shop"), SHOP_SOURCE).otherwise(GROCERY_SOURCE)
    return items_df.select(
        surrogate_key(source, "order_id", "product_id").alias("order_item_sk"),
        *_surrogate_keys("order", "product", source=source),
        source.alias("_source_system"),
        *_natural_ids("order"),
        *items_df.drop("in_shop", "order_id", "product_id").columns,
    )


def line_aggregates() -> list[Column]:
    """Return aggregates that merge lines with the same order and product. Quantity defaults to 1 if all are null."""
    return [
        F.coalesce(F.sum("quantity"), F.lit(1)).alias("quantity"),
        F.max("unit_price").alias("unit_price"),
        F.sum("subtotal").cast(AMOUNT_TYPE).alias("total_price"),
    ]


def payments(versions: DataFrame) -> DataFrame:
    return get_open_versions(versions).select(
        *_surrogate_keys("payment", "order"),
        "_source_system",
        *_natural_ids("payment", "order"),
        date_key("payment_created_at").alias("date_id"),
        "payment_amount",
        *_trim_columns("payment_method", "payment_status"),
        "payment_created_at",
    )


def shipments(versions: DataFrame) -> DataFrame:
    return get_open_versions(versions).select(
        *_surrogate_keys("shipment", "order", "warehouse"),
        "_source_system",
        *_natural_ids("shipment", "order", "warehouse"),
        date_key("shipment_date").alias("date_id"),
        *_trim_columns("carrier", "shipment_status"),
        "shipment_date",
    )


def returns(versions: DataFrame) -> DataFrame:
    return get_open_versions(versions).select(
        *_surrogate_keys("return", "order", "customer"),
        "_source_system",
        *_natural_ids("return", "order"),
        date_key("return_date").alias("date_id"),
        *_trim_columns("return_reason", "return_status"),
        "return_date",
    )


def order_history(versions: DataFrame) -> DataFrame:
    return _build_event_log(
        versions,
        *_surrogate_keys("order", "customer"),
        "_source_system",
        *_natural_ids("order"),
        *_trim_columns("order_status"),
        "total_amount",
    )


def payment_history(versions: DataFrame) -> DataFrame:
    return _build_event_log(
        versions,
        *_surrogate_keys("payment", "order"),
        "_source_system",
        *_natural_ids("payment"),
        "payment_amount",
        *_trim_columns("payment_method", "payment_status"),
    )


def shipment_history(versions: DataFrame) -> DataFrame:
    return _build_event_log(
        versions,
        *_surrogate_keys("shipment", "order", "warehouse"),
        "_source_system",
        *_natural_ids("shipment"),
        *_trim_columns("carrier", "shipment_status"),
    )


def return_history(versions: DataFrame) -> DataFrame:
    return _build_event_log(
        versions,
        *_surrogate_keys("return", "order", "customer"),
        "_source_system",
        *_natural_ids("return", "order"),
        *_trim_columns("return_reason", "return_status"),
    )


def _build_event_log(versions: DataFrame, *columns: Column | str) -> DataFrame:
    return versions.select(
        surrogate_key(SHOP_SOURCE, "scd_id").alias("event_sk"),
        *columns,
        "valid_from",
        F.coalesce("valid_to", timestamp_literal(END_OF_TIME)).alias("valid_to"),
        F.col("valid_to").isNull().cast("int").alias("is_current_status"),
    )


def _surrogate_keys(*entities: str, source: Column | str = SHOP_SOURCE) -> list[Column]:
    return [
        surrogate_key(source, f"{entity}_id").alias(f"{entity}_sk")
        for entity in entities
    ]


def _natural_ids(*entities: str) -> list[Column]:
    return [F.col(f"{entity}_id").alias(f"natural_{entity}_id") for entity in entities]


def _trim_columns(*names: str) -> list[Column]:
    return [F.trim(name).alias(name) for name in names]
