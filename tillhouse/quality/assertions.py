"""Cross-table business rules. Each takes the DataFrame under test and all tables, and returns the failing rows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.domain import SHOP_SOURCE, Tables
from tillhouse.functions.keys import surrogate_key
from tillhouse.functions.numbers import AMOUNT_TOLERANCE, TOTAL_TYPE, coalesce_zero
from tillhouse.operators.joins import skew_aware_join
from tillhouse.plans.bronze import filter_shop_rows


def mismatched_totals(orders: DataFrame, tables: Tables) -> DataFrame:
    """Find shop orders whose total does not match the sum of their lines. Orders with a null total pass."""
    line_totals_df = (
        tables["bronze_order_items"]
        .groupBy(F.col("order_id").alias("natural_order_id"))
        .agg(F.sum("subtotal").alias("sum_items"))
    )
    difference = F.abs(F.col("total_amount") - coalesce_zero("sum_items")).cast(
        TOTAL_TYPE
    )
    mismatches_df = (
        filter_shop_rows(orders)
        .join(line_totals_df, "natural_order_id", "left")
        .filter(difference > AMOUNT_TOLERANCE)
    )
    return mismatches_df.select(
        surrogate_key(SHOP_SOURCE, "natural_order_id").alias("order_sk"),
        "total_amount",
        "sum_items",
        difference.alias("difference"),
    )


def undelivered_returns(returns: DataFrame, tables: Tables) -> DataFrame:
    """Find returns whose shop order currently has a status other than DELIVERED."""
    undelivered_orders_df = filter_shop_rows(tables["fact_orders"]).filter(
        F.col("order_status") != "DELIVERED"
    )
    violations_df = skew_aware_join(
        returns,
        undelivered_orders_df.select("natural_order_id", "order_status"),
        "natural_order_id",
    )
    return violations_df.select("return_sk", "order_sk", "order_status")
