"""Gold marts: denormalized tables for dashboards, built from silver tables.

Where the grain allows, facts are aggregated before joining to dimensions, so a hot key such as a best-selling product
or the guest account shuffles only one row per task. Shop lines join to orders on the natural ID, which is much smaller
than the surrogate key. Lines have no natural product ID, so they use the product surrogate key in binary form.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.domain import NOT_APPLICABLE, SHOP_SOURCE
from tillhouse.functions.dates import clock_hours_between, date_from_key, date_literal
from tillhouse.functions.keys import binary_key, surrogate_key
from tillhouse.functions.numbers import (
    TOTAL_TYPE,
    coalesce_zero,
    ratio,
    rounded_amount,
    rounded_rate,
    total,
    fill_nulls_with_zero,
)
from tillhouse.functions.text import coalesce_unknown
from tillhouse.operators.joins import join_one_to_many, skew_aware_join
from tillhouse.operators.skew import (
    copartition_by_key,
    build_hot_key_condition,
    is_small,
)
from tillhouse.plans.bronze import filter_shop_rows

ORDER_ID = "natural_order_id"

# RFM segment thresholds: days since the last order, and order counts.
ACTIVE_WITHIN_DAYS = 30
CHURNED_AFTER_DAYS = 90
VIP_MIN_ORDERS = 5
NEW_MAX_ORDERS = 2
CHURNED_MAX_ORDERS = 1

# The order status for each milestone, and the start and end milestones for each lead time.
MILESTONES = {
    "pending_at": "PENDING",
    "processing_at": "PROCESSING",
    "shipped_at": "SHIPPED",
    "delivered_at": "DELIVERED",
}
LEAD_TIMES = {
    "hours_to_process": ("pending_at", "processing_at"),
    "hours_to_ship": ("processing_at", "shipped_at"),
    "hours_to_deliver": ("shipped_at", "delivered_at"),
    "total_fulfillment_hours": ("pending_at", "delivered_at"),
}


def customer_rfm(customers: DataFrame, orders: DataFrame, today: date) -> DataFrame:
    """Compute recency, frequency, monetary value and segment per shop customer. Those with no orders are 'Regular'."""
    activity_df = (
        filter_shop_rows(orders)
        .groupBy("customer_sk")
        .agg(
            date_from_key(F.max("date_id")).alias("last_order_date"),
            F.count("*").alias("frequency"),
            total("total_amount").alias("monetary"),
        )
    )
    recency = F.datediff(date_literal(today), "last_order_date")
    frequency = F.col("frequency")
    segment = (
        F.when((recency <= ACTIVE_WITHIN_DAYS) & (frequency >= VIP_MIN_ORDERS), "VIP")
        .when(
            (recency > CHURNED_AFTER_DAYS) & (frequency <= CHURNED_MAX_ORDERS),
            "Churned",
        )
        .when((recency <= ACTIVE_WITHIN_DAYS) & (frequency <= NEW_MAX_ORDERS), "New")
        .otherwise("Regular")
    )
    profiles_df = filter_shop_rows(customers).join(activity_df, "customer_sk", "left")
    return profiles_df.select(
        "customer_sk",
        "natural_customer_id",
        "first_name",
        "last_name",
        "email",
        "loyalty_tier",
        "last_order_date",
        recency.alias("recency"),
        *fill_nulls_with_zero("frequency", "monetary"),
        segment.alias("rfm_segment"),
    )


def first_reached(milestone: str) -> Column:
    """Return an aggregate over an order's history for the earliest time it had the milestone's status."""
    return F.min(
        F.when(F.col("order_status") == MILESTONES[milestone], F.col("valid_from"))
    ).alias(milestone)


def order_milestones(order_history: DataFrame) -> DataFrame:
    """Compute milestone timestamps and lead times in clock hours for each order with a PENDING version."""
    milestones_df = order_history.groupBy("natural_order_id").agg(
        *map(first_reached, MILESTONES)
    )
    lead_times = {
        name: clock_hours_between(*bounds) for name, bounds in LEAD_TIMES.items()
    }
    return milestones_df.filter(F.col("pending_at").isNotNull()).withColumns(lead_times)


def fulfillment_times(
    order_history: DataFrame, shipments: DataFrame, warehouses: DataFrame
) -> DataFrame:
    """Return order lead times with one row per shipment, or a single row for an order with no shipments."""
    order_warehouses_df = shipments.select("natural_order_id", "natural_warehouse_id")
    warehouse_names_df = warehouses.select(
        "natural_warehouse_id", "warehouse_sk", "warehouse_name"
    )
    fulfillment_df = join_one_to_many(
        order_milestones(order_history), order_warehouses_df, "natural_order_id"
    )
    return skew_aware_join(
        fulfillment_df,
        warehouse_names_df,
        "natural_warehouse_id",
        "left",
        skewed_like=order_warehouses_df,
    ).select(
        surrogate_key(SHOP_SOURCE, "natural_order_id").alias("order_sk"),
        "natural_order_id",
        F.lit(SHOP_SOURCE).alias("_source_system"),
        *MILESTONES,
        *LEAD_TIMES,
        "warehouse_sk",
        coalesce_unknown("warehouse_name").alias("warehouse_name"),
    )


def order_returns_analysis(
    returns: DataFrame, orders: DataFrame, customers: DataFrame
) -> DataFrame:
    """Enrich every return with order and customer attributes, where available."""
    original_orders_df = filter_shop_rows(orders).select(
        ORDER_ID,
        F.lit(True).alias("known_order"),
        F.col("date_id").alias("original_order_date_id"),
        F.col("total_amount").alias("original_order_amount"),
    )
    tiers_df = filter_shop_rows(customers).select(
        "customer_sk", F.col("customer_sk").alias("known_customer"), "loyalty_tier"
    )
    returns_with_orders_df = skew_aware_join(
        returns, original_orders_df, ORDER_ID, "left"
    )
    return skew_aware_join(
        returns_with_orders_df, tiers_df, "customer_sk", "left", skewed_like=returns
    ).select(
        "return_sk",
        "order_sk",
        "natural_return_id",
        F.col("date_id").alias("return_date_id"),
        "return_reason",
        "return_status",
        F.when(F.col("known_order"), F.col(ORDER_ID)).alias(ORDER_ID),
        "original_order_date_id",
        "original_order_amount",
        F.col("known_customer").alias("customer_sk"),
        "loyalty_tier",
    )


def payment_summary(payments: DataFrame, calendar: DataFrame) -> DataFrame:
    """Aggregate payment counts, amounts and outcome rates by calendar day and payment method."""
    amount = F.col("payment_amount")
    transaction_count = F.count("*")
    succeeded, failed, refunded = (
        F.col("payment_status") == status
        for status in ("SUCCESS", "FAILED", "REFUNDED")
    )
    success_amount = total(F.when(succeeded, amount))
    refund_amount = total(F.when(refunded, amount))
    daily_df = payments.groupBy("date_id", "payment_method").agg(
        transaction_count.alias("total_transactions"),
        F.sum(amount).alias("gross_amount"),
        (success_amount - refund_amount).cast(TOTAL_TYPE).alias("net_amount"),
        rounded_amount(F.sum(amount), F.count(amount)).alias("avg_transaction_amount"),
        F.max(amount).alias("max_transaction_amount"),
        F.min(amount).alias("min_transaction_amount"),
        F.count_if(succeeded).alias("success_count"),
        F.count_if(failed).alias("failure_count"),
        F.count_if(refunded).alias("refund_count"),
        success_amount.alias("success_amount"),
        total(F.when(failed, amount)).alias("failed_amount"),
        refund_amount.alias("refund_amount"),
        rounded_rate(F.count_if(succeeded), transaction_count).alias("success_rate"),
        rounded_rate(F.count_if(failed), transaction_count).alias("failure_rate"),
        rounded_rate(F.count_if(refunded), transaction_count).alias("refund_rate"),
    )
    dates_df = calendar.select(
        "date_id", "date", "year", "quarter", "month", "day_of_month", "is_weekend"
    )
    return dates_df.join(daily_df, "date_id").withColumnRenamed("date", "full_date")


def product_performance(
    products: DataFrame, items: DataFrame, returns: DataFrame
) -> DataFrame:
    """Compute all-time units, revenue and returns per product. A return is attributed to every product in its order."""
    lines_df = _add_packed_product_key(items).select(
        "_source_system", ORDER_ID, "product", "quantity", "total_price"
    )
    shop_lines_df = skew_aware_join(
        filter_shop_rows(lines_df), returns.groupBy(ORDER_ID).count(), ORDER_ID, "left"
    )
    all_lines_df = shop_lines_df.unionByName(
        lines_df.filter(F.col("_source_system") != SHOP_SOURCE),
        allowMissingColumns=True,
    )
    sales_df = all_lines_df.groupBy("product").agg(
        F.sum("quantity").alias("total_quantity_sold"),
        total("total_price").alias("total_revenue_generated"),
        F.sum("count").alias("return_count"),
    )
    quantity_sold = F.col("total_quantity_sold")
    metrics_df = _add_packed_product_key(products).join(sales_df, "product", "left")
    return metrics_df.select(
        "product_sk",
        "product_name",
        "category_name",
        "supplier_name",
        *fill_nulls_with_zero(
            "total_quantity_sold", "total_revenue_generated", "return_count"
        ),
        coalesce_zero(
            F.when(quantity_sold > 0, ratio(F.col("return_count"), quantity_sold))
        ).alias("return_rate"),
    )


def return_by_product(
    products: DataFrame, items: DataFrame, returns: DataFrame
) -> DataFrame:
    """Compute the return rate and most common return reason per shop product, using approved returns.

    A returned order is counted once per distinct reason, so the rate can exceed 1.
    """
    reasons_df = (
        filter_approved_returns(returns).select(ORDER_ID, "return_reason").distinct()
    )
    reasons_df = reasons_df.withColumn(
        "nth",
        F.row_number().over(Window.partitionBy(ORDER_ID).orderBy("return_reason")),
    )
    lines_df = _add_packed_product_key(filter_shop_rows(items)).select(
        ORDER_ID, "product", "quantity", "unit_price", "total_price"
    )
    # The fact has one row per order and product, so a plain count gives the distinct order count.
    grouped_by_reason = skew_aware_join(lines_df, reasons_df, ORDER_ID, "left").groupBy(
        "product", "return_reason"
    )

    def nullify_duplicates(column: str) -> Column:
        """Keep the value only on a line's first row, since the join duplicates the line for each return reason."""
        return F.when(F.coalesce("nth", F.lit(1)) == 1, F.col(column))

    partial_agg_df = grouped_by_reason.agg(
        F.count("nth").alias("returned"),
        F.count(nullify_duplicates(ORDER_ID)).alias("orders"),
        F.count(nullify_duplicates("product")).alias("lines"),
        *(
            F.sum(nullify_duplicates(name)).alias(name)
            for name in ("quantity", "unit_price", "total_price")
        ),
    )
    sales_df = partial_agg_df.groupBy("product").agg(
        F.sum("orders").alias("total_orders"),
        F.sum("quantity").alias("total_units_sold"),
        total("total_price").alias("total_revenue"),
        rounded_amount(total("unit_price"), F.sum("lines")).alias("avg_selling_price"),
        F.sum("returned").alias("total_return_orders"),
        F.max(
            F.when(F.col("returned") > 0, F.struct("returned", "return_reason"))
        ).alias("top"),
    )
    metrics_df = _add_packed_product_key(filter_shop_rows(products)).join(
        sales_df, "product", "left"
    )
    return metrics_df.select(
        "product_sk",
        "product_name",
        "category_name",
        "sub_category_name",
        "supplier_name",
        *fill_nulls_with_zero(
            "current_price", "total_orders", "total_units_sold", "total_revenue"
        ),
        *fill_nulls_with_zero("avg_selling_price", "total_return_orders"),
        rounded_rate(coalesce_zero("total_return_orders"), F.col("total_orders")).alias(
            "return_rate"
        ),
        F.coalesce("top.return_reason", F.lit(NOT_APPLICABLE)).alias(
            "top_return_reason"
        ),
        coalesce_zero("top.returned").alias("top_reason_count"),
    )


def sales_by_category(
    items: DataFrame,
    orders: DataFrame,
    products: DataFrame,
    returns: DataFrame,
    calendar: DataFrame,
) -> DataFrame:
    """Aggregate monthly shop sales by product category, with exact order counts."""
    period_columns = ["year", "quarter", "month"]
    category_columns = ["category_name", "sub_category_name"]
    returned_orders_df = (
        filter_approved_returns(returns)
        .select(ORDER_ID)
        .distinct()
        .withColumn("returned", F.lit(True))
    )
    orders = filter_shop_rows(orders).select(ORDER_ID, "date_id")
    order_periods_df = skew_aware_join(
        orders, calendar.select("date_id", *period_columns), "date_id"
    ).drop("date_id")
    order_periods_df = order_periods_df.join(returned_orders_df, ORDER_ID, "left")
    items = _add_packed_product_key(filter_shop_rows(items)).select(
        ORDER_ID, "product", "quantity", "total_price"
    )
    items_with_category_df = skew_aware_join(
        items,
        _add_packed_product_key(filter_shop_rows(products)).select(
            "product", *category_columns
        ),
        "product",
    )
    lines_df = items_with_category_df.drop("product")
    if not is_small(items) and build_hot_key_condition(items, [ORDER_ID]) is None:
        lines_df, order_periods_df = copartition_by_key(
            ORDER_ID, lines_df, order_periods_df
        )
    sales_df = skew_aware_join(lines_df, order_periods_df, ORDER_ID, skewed_like=items)
    # The join output is partitioned by order, so pre-aggregating to count distinct orders needs no extra shuffle.
    order_totals_df = sales_df.groupBy(
        ORDER_ID, "returned", *category_columns, *period_columns
    ).agg(F.sum("quantity").alias("units"), F.sum("total_price").alias("revenue"))
    order_count = F.count("*")
    units = F.sum("units")
    revenue = total("revenue")
    return order_totals_df.groupBy(*category_columns, *period_columns).agg(
        order_count.alias("total_orders"),
        units.alias("total_units_sold"),
        revenue.alias("total_revenue"),
        rounded_amount(revenue, order_count).alias("avg_order_value"),
        rounded_amount(revenue, units).alias("avg_unit_price"),
        F.count("returned").alias("returned_orders"),
        rounded_rate(F.count("returned"), order_count).alias("return_rate"),
    )


def sales_performance_daily(orders: DataFrame, calendar: DataFrame) -> DataFrame:
    """Aggregate shop order counts and revenue for every day in `calendar`, regardless of order status."""
    sales_df = (
        filter_shop_rows(orders)
        .groupBy("date_id")
        .agg(
            F.count("*").alias("total_orders"),
            total("total_amount").alias("total_revenue"),
            ratio(total("total_amount"), F.count("*")).alias("average_order_value"),
        )
    )
    return calendar.join(sales_df, "date_id", "left").select(
        "date_id",
        F.col("date").alias("full_date"),
        "day_of_week",
        "is_weekend",
        *fill_nulls_with_zero("total_orders", "total_revenue", "average_order_value"),
    )


def filter_approved_returns(returns: DataFrame) -> DataFrame:
    return returns.filter(F.col("return_status") == "APPROVED")


def _add_packed_product_key(df: DataFrame) -> DataFrame:
    return df.withColumn("product", binary_key("product_sk"))
