"""Accumulating snapshot: one wide row per shop order, so dashboards can avoid fact-to-fact joins.

Built from bronze tables, because silver retains neither individual order lines nor an order's time of day.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.numbers import total, fill_nulls_with_zero
from tillhouse.plans.marts import first_reached
from tillhouse.plans.snapshots import get_open_versions


def accumulating_snapshot(
    orders: DataFrame,
    lines: DataFrame,
    payments: DataFrame,
    shipments: DataFrame,
    returns: DataFrame,
) -> DataFrame:
    """Build the snapshot, pre-aggregating child tables by order so all joins are one-to-one and share a shuffle."""
    versions_df = orders.withColumns(
        {
            "order_status": F.trim("order_status"),
            "order_date": F.col("order_created_at"),
        }
    )
    attributes = ("customer_id", "order_date", "order_status", "total_amount")
    snapshot_df = _aggregate_by_order(
        versions_df,
        *(F.max_by(name, "valid_from").alias(name) for name in attributes),
        first_reached("pending_at"),
        first_reached("delivered_at"),
    )
    child_dfs = [
        _aggregate_by_order(
            lines,
            F.count("*").alias("line_count"),
            F.sum("quantity").alias("units"),
            total("subtotal").alias("line_total"),
        ),
        _aggregate_by_order(
            get_open_versions(payments),
            _sum_payments_with_status("SUCCESS").alias("paid_amount"),
            _sum_payments_with_status("REFUNDED").alias("refunded_amount"),
        ),
        _aggregate_by_order(
            get_open_versions(shipments),
            F.count("*").alias("shipment_count"),
            F.min("shipment_date").alias("first_shipment_date"),
        ),
        _aggregate_by_order(
            get_open_versions(returns),
            F.count("*").alias("return_count"),
            F.count_if(F.trim("return_status") == "APPROVED").alias("approved_returns"),
        ),
    ]
    for child_df in child_dfs:
        snapshot_df = snapshot_df.join(child_df, "order_id", "left")
    return snapshot_df.select(
        "order_id",
        *attributes,
        *fill_nulls_with_zero(
            "line_count",
            "units",
            "line_total",
            "paid_amount",
            "refunded_amount",
            "shipment_count",
        ),
        "first_shipment_date",
        *fill_nulls_with_zero("return_count", "approved_returns"),
        "pending_at",
        "delivered_at",
    )


def _aggregate_by_order(df: DataFrame, *aggregates: Column) -> DataFrame:
    return df.groupBy("order_id").agg(*aggregates)


def _sum_payments_with_status(status: str) -> Column:
    return total(F.when(F.trim("payment_status") == status, F.col("payment_amount")))
