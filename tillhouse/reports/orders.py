"""Order lifecycle reports: backlog, status transitions, lead times and payment reconciliation.

A `status_log` has the columns `natural_order_id`, `order_status` and `valid_from`. Either the history fact table or
the raw extracts can be used, because rows with an unchanged status affect neither status intervals nor milestones.
"""

from datetime import date
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.domain import Tables
from tillhouse.functions.dates import date_literal, elapsed_seconds, seconds_to_hours
from tillhouse.functions.numbers import (
    AMOUNT_TOLERANCE,
    TOTAL_TYPE,
    coalesce_zero,
    ratio,
    total,
    fill_nulls_with_zero,
)
from tillhouse.functions.text import coalesce_unknown
from tillhouse.operators.history import find_versions
from tillhouse.operators.joins import skew_aware_join
from tillhouse.operators.ranks import quantile, add_cumulative_counts
from tillhouse.plans.bronze import filter_shop_rows
from tillhouse.plans.marts import order_milestones

# The date on which the shop was first polled.
HISTORY_START = date(2023, 1, 1)
# The relative rank error of an approximate quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2_000


def daily_backlog(tables: Tables, last: date, first: date = HISTORY_START) -> DataFrame:
    """Return the order count and total amount per status at the start of each day from `first` to `last`.

    Each version emits a positive delta when it enters its status and a negative one when it leaves. Running sums of
    the deltas give the daily totals without a range join between versions and dates.
    """

    def first_snapshot_date(timestamp_col: str) -> Column:
        return F.greatest(
            F.date_add(
                F.to_date(F.col(timestamp_col) - F.expr("INTERVAL 1 MICROSECOND")), 1
            ),
            date_literal(first),
        )

    signed_events = F.stack(F.lit(2), F.lit(1), "enters", F.lit(-1), "leaves").alias(
        "sign", "changed_on"
    )
    daily_deltas = (
        tables["fact_orders_history"]
        .withColumns(
            {
                "enters": first_snapshot_date("valid_from"),
                "leaves": first_snapshot_date("valid_to"),
            }
        )
        .select("order_status", "total_amount", signed_events)
        .filter(F.col("changed_on") <= date_literal(last))
        .groupBy("order_status", "changed_on")
        .agg(
            F.sum("sign").alias("orders"),
            total(F.col("sign") * F.col("total_amount")).alias("amount"),
        )
    )
    # Window partitions stay small: the input has at most one row per status and day.
    status_window = Window.partitionBy("order_status").orderBy("changed_on")
    interval_end = F.coalesce(
        F.date_sub(F.lead("changed_on").over(status_window), 1), date_literal(last)
    )
    running_totals = daily_deltas.select(
        F.sequence("changed_on", interval_end).alias("days"),
        "order_status",
        F.sum("orders").over(status_window).alias("orders"),
        F.sum("amount").over(status_window).cast(TOTAL_TYPE).alias("total_amount"),
    )
    backlog = running_totals.filter(F.col("orders") > 0)
    return backlog.select(
        F.explode("days").alias("as_of_date"), "order_status", "orders", "total_amount"
    )


def status_transitions(status_log: DataFrame) -> DataFrame:
    """Return transition counts for each pair of statuses and the hours spent in the previous status."""
    status_events = status_log.select("natural_order_id", "order_status", "valid_from")
    status_intervals = find_versions(
        status_events,
        "natural_order_id",
        "valid_from",
        ["order_status"],
        look_ahead=["order_status"],
    )
    transitions = status_intervals.filter(F.col("valid_to").isNotNull()).select(
        "natural_order_id",
        F.col("order_status").alias("from_status"),
        F.col("next_order_status").alias("to_status"),
        seconds_to_hours(elapsed_seconds(F.col("valid_from"), F.col("valid_to"))).alias(
            "hours"
        ),
    )
    return transitions.groupBy("from_status", "to_status").agg(
        F.count("*").alias("transitions"),
        F.count_distinct("natural_order_id").alias("orders"),
        F.avg("hours").alias("avg_hours"),
        F.max("hours").alias("max_hours"),
    )


def lead_times_by_warehouse(status_log: DataFrame, tables: Tables) -> DataFrame:
    """Return the exact mean, median and 90th percentile of fulfilment hours per warehouse, weighted by shipment count.

    Orders without a shipment and shipments from an unknown warehouse are grouped under a null `warehouse_id`.
    """
    warehouses = tables["dim_warehouses"].select(
        "natural_warehouse_id",
        F.col("natural_warehouse_id").alias("warehouse_id"),
        "warehouse_name",
    )
    warehouse_cols = ["warehouse_id", "warehouse_name"]
    # Pre-aggregate to at most one row per order and warehouse, regardless of the order's shipment count.
    shipments = tables["fact_shipments"].select(
        "natural_order_id", "natural_warehouse_id"
    )
    enriched_shipments = skew_aware_join(
        shipments, warehouses, "natural_warehouse_id", "left"
    )
    shipment_counts = enriched_shipments.groupBy(
        "natural_order_id", *warehouse_cols
    ).count()
    lead_times = order_milestones(status_log).join(
        shipment_counts, "natural_order_id", "left"
    )

    weight = F.coalesce("count", F.lit(1))
    avg_inputs = {
        f"avg_{name}": F.col(name)
        for name in ("hours_to_process", "hours_to_ship", "hours_to_deliver")
    }
    avg_inputs["avg_total_hours"] = F.col("total_fulfillment_hours")
    histogram = lead_times.groupBy(*warehouse_cols, "total_fulfillment_hours").agg(
        F.sum(weight).alias("records"),
        F.count("*").alias("orders"),
        *(
            F.sum(hours * weight).alias(f"{name}_sum")
            for name, hours in avg_inputs.items()
        ),
        *(
            F.sum(F.when(hours.isNotNull(), weight)).alias(f"{name}_count")
            for name, hours in avg_inputs.items()
        ),
    )
    warehouse_stats = (
        add_cumulative_counts(
            histogram, "warehouse_id", "total_fulfillment_hours", "records"
        )
        .groupBy(*warehouse_cols)
        .agg(
            F.sum("records").alias("records"),
            F.sum("orders").alias("orders"),
            *(
                ratio(F.sum(f"{name}_sum"), F.sum(f"{name}_count")).alias(name)
                for name in avg_inputs
            ),
            quantile("total_fulfillment_hours", Fraction(1, 2)).alias(
                "median_total_hours"
            ),
            quantile("total_fulfillment_hours", Fraction(9, 10)).alias(
                "p90_total_hours"
            ),
        )
    )
    return warehouse_stats.withColumn(
        "warehouse_name", coalesce_unknown("warehouse_name")
    )


def lead_time_quantiles(status_log: DataFrame) -> DataFrame:
    """Return approximate quantiles of the hours from pending to delivered, per order month and overall ('all')."""
    delivered = order_milestones(status_log).filter(F.col("delivered_at").isNotNull())
    lead_times = delivered.select(
        F.explode(
            F.array(F.date_format(F.to_date("pending_at"), "yyyy-MM"), F.lit("all"))
        ).alias("period"),
        seconds_to_hours(
            elapsed_seconds(F.col("pending_at"), F.col("delivered_at"))
        ).alias("hours"),
    )
    percentiles = {"p50_hours": 0.5, "p90_hours": 0.9, "p99_hours": 0.99}
    estimates = F.percentile_approx(
        "hours", list(percentiles.values()), QUANTILE_ACCURACY
    )
    quantile_cols = [
        estimates[index].alias(name) for index, name in enumerate(percentiles)
    ]
    return lead_times.groupBy("period").agg(
        F.count("*").alias("orders"), *quantile_cols
    )


def payment_findings(tables: Tables) -> DataFrame:
    """Return orders whose successful payments differ from the amount due, and payments with no matching order."""
    due_amount = F.when(F.col("order_status") == "CANCELLED", 0).otherwise(
        F.col("total_amount")
    )
    orders = filter_shop_rows(tables["fact_orders"]).select(
        "natural_order_id", coalesce_zero(due_amount).alias("due_amount")
    )
    payment_totals = (
        tables["fact_payments"]
        .filter(
            (F.col("payment_status") == "SUCCESS")
            & F.col("natural_order_id").isNotNull()
        )
        .groupBy("natural_order_id")
        .agg(
            total("payment_amount").alias("paid_amount"), F.count("*").alias("payments")
        )
    )
    difference = (coalesce_zero("paid_amount") - coalesce_zero("due_amount")).cast(
        TOTAL_TYPE
    )
    discrepancy_type = (
        F.when(F.col("due_amount").isNull(), "no_order")
        .when(difference > AMOUNT_TOLERANCE, "overpaid")
        .when(difference < -AMOUNT_TOLERANCE, "underpaid")
    )
    reconciliation = orders.join(payment_totals, "natural_order_id", "full").select(
        F.col("natural_order_id").alias("order_id"),
        *fill_nulls_with_zero("due_amount", "paid_amount", "payments"),
        difference.alias("difference"),
        discrepancy_type.alias("finding"),
    )
    return reconciliation.filter(F.col("finding").isNotNull())
