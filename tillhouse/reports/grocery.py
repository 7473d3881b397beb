"""Grocery basket reports: reorder rates and products frequently bought together."""

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.domain import Tables
from tillhouse.functions.numbers import ratio
from tillhouse.functions.text import display_name
from tillhouse.operators.baskets import find_frequent_pairs
from tillhouse.operators.joins import skew_aware_join
from tillhouse.operators.sets import union_all
from tillhouse.operators.skew import repartition_unless_skewed
from tillhouse.plans.dimensions import add_department_and_aisle
from tillhouse.sources.schemas import BASKET_LINE_SCHEMA

BASKET_TABLES = (
    "bronze_grocery_order_products_prior",
    "bronze_grocery_order_products_train",
)


def basket_lines(tables: Tables) -> DataFrame:
    """Union the prior and train basket lines. Lines that were loaded twice are not deduplicated."""
    return union_all(
        tables[name].select(*BASKET_LINE_SCHEMA.names) for name in BASKET_TABLES
    )


def reorder_rates(tables: Tables) -> DataFrame:
    """Return line count, distinct orders and users, reorder rate and mean cart position per department and aisle."""
    products = add_department_and_aisle(
        *(
            tables[f"bronze_grocery_{name}"]
            for name in ("products", "departments", "aisles")
        )
    )
    product_lookup = products.select("product_id", "department", "aisle")
    raw_lines = basket_lines(tables)
    lines = skew_aware_join(
        repartition_unless_skewed(raw_lines, "order_id").distinct(),
        product_lookup,
        "product_id",
        "left",
        skewed_like=raw_lines,
    )
    group_cols = [display_name(name).alias(name) for name in ("department", "aisle")]
    # Pre-aggregate to at most one row per order, department and aisle, regardless of basket size.
    per_order = lines.groupBy(*group_cols, "order_id").agg(
        F.count("*").alias("lines"),
        F.count_if(F.col("reordered") == 1).alias("reordered"),
        F.count_if(F.col("reordered").isin(0, 1)).alias("flagged"),
        F.sum("add_to_cart_order").alias("position_sum"),
        F.count("add_to_cart_order").alias("positions"),
    )
    order_users = (
        tables["bronze_grocery_orders"]
        .groupBy("order_id")
        .agg(F.max("user_id").alias("user_id"))
    )
    return (
        per_order.join(order_users, "order_id", "left")
        .groupBy("department", "aisle")
        .agg(
            F.sum("lines").alias("lines"),
            F.count("*").alias("orders"),
            F.count_distinct("user_id").alias("users"),
            ratio(F.sum("reordered"), F.sum("flagged")).alias("reorder_rate"),
            ratio(F.sum("position_sum"), F.sum("positions")).alias("avg_cart_position"),
        )
    )


def bought_together(
    tables: Tables, min_baskets: int = 2, min_support: Fraction = Fraction(1, 2000)
) -> DataFrame:
    """Return frequent product pairs with their support, confidence in both directions, and lift."""
    pairs = find_frequent_pairs(
        basket_lines(tables).select("order_id", "product_id"), min_baskets, min_support
    )
    return pairs.withColumnsRenamed({"a": "product_a", "b": "product_b"})
