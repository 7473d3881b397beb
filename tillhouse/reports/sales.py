"""Sales dashboards: revenue and distinct customer counts over time and by category."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.domain import Tables
from tillhouse.functions.dates import in_calendar
from tillhouse.functions.numbers import (
    TOTAL_TYPE,
    coalesce_zero,
    ratio,
    total,
    fill_nulls_with_zero,
)
from tillhouse.operators.joins import skew_aware_join
from tillhouse.plans.bronze import filter_shop_rows
from tillhouse.plans.snapshots import get_open_versions

ACTIVE_DAYS = 30
# 2^14 registers give a standard error of 0.8% and use at most 16 KB per sketch.
SKETCH_BITS = 14


def dated_orders(tables: Tables) -> DataFrame:
    """Return shop orders of any status created within the calendar's date range."""
    orders = get_open_versions(tables["bronze_orders"]).filter(
        in_calendar("order_created_at")
    )
    return orders.select(
        "order_id",
        "customer_id",
        F.to_date("order_created_at").alias("full_date"),
        "total_amount",
    )


def product_categories(tables: Tables) -> DataFrame:
    products = filter_shop_rows(tables["dim_products"])
    return products.select(
        F.col("natural_product_id").cast("bigint").alias("product_id"), "category_name"
    )


def sold_lines(tables: Tables) -> DataFrame:
    """Return shop order lines that match a known product and a dated order, with category, customer and order month."""
    lines = tables["bronze_order_items"].select("order_id", "product_id", "subtotal")
    orders = dated_orders(tables).select(
        "order_id", "customer_id", F.trunc("full_date", "month").alias("month_start")
    )
    categorised_lines = skew_aware_join(
        lines, product_categories(tables), "product_id"
    ).drop("product_id")
    return skew_aware_join(categorised_lines, orders, "order_id", skewed_like=lines)


def daily_sales_overview(tables: Tables) -> DataFrame:
    """Return order count, revenue with rolling and period-to-date totals, and active customers per calendar day.

    The rolling distinct customer count is exact and avoids exploding rows across the window: each customer order date
    emits +1, then -1 when it leaves the window or on the customer's next order date, whichever comes first.
    """
    per_customer_day = (
        dated_orders(tables)
        .groupBy("customer_id", "full_date")
        .agg(F.count("*").alias("orders"), F.sum("total_amount").alias("revenue"))
    )
    # Each window partition has at most one row per calendar day, even for the guest account.
    next_order_date = F.lead("full_date").over(
        Window.partitionBy("customer_id").orderBy("full_date")
    )
    active_intervals = per_customer_day.withColumn(
        "until", F.least(next_order_date, F.date_add("full_date", ACTIVE_DAYS))
    )
    boundary_events = active_intervals.select(
        "customer_id", "orders", "revenue", F.posexplode(F.array("full_date", "until"))
    )
    is_start = F.col("pos") == 0
    daily_totals = boundary_events.groupBy(F.col("col").alias("full_date")).agg(
        F.sum(F.when(is_start, F.col("orders"))).alias("total_orders"),
        total(F.when(is_start, F.col("revenue"))).alias("revenue"),
        F.sum(
            F.when(F.col("customer_id").isNull(), 0).when(is_start, 1).otherwise(-1)
        ).alias("change"),
    )
    daily_series = (
        tables["dim_date"]
        .withColumnRenamed("date", "full_date")
        .join(daily_totals, "full_date", "left")
    )

    # Unpartitioned windows are safe here: the input has one row per calendar day.
    date_window = Window.orderBy("full_date")
    revenue_windows = {
        "revenue_7d": date_window.rowsBetween(-6, 0),
        "revenue_30d": date_window.rowsBetween(-29, 0),
        "revenue_mtd": date_window.partitionBy("year", "month"),
        "revenue_ytd": date_window.partitionBy("year"),
    }
    return daily_series.select(
        "full_date",
        *fill_nulls_with_zero("total_orders", "revenue"),
        *(
            coalesce_zero(F.sum("revenue").over(window)).cast(TOTAL_TYPE).alias(name)
            for name, window in revenue_windows.items()
        ),
        coalesce_zero(F.sum("change").over(date_window)).alias(
            f"active_customers_{ACTIVE_DAYS}d"
        ),
    )


def category_contribution(tables: Tables) -> DataFrame:
    """Return each category's revenue, rank, share of total revenue and cumulative share in rank order."""
    category_revenue = (
        sold_lines(tables)
        .groupBy("category_name")
        .agg(total("subtotal").alias("revenue"))
    )
    # Unpartitioned windows are safe here: the input has one row per category.
    rank_window = Window.orderBy(F.desc("revenue"), "category_name")
    total_revenue = F.sum("revenue").over(Window.partitionBy())
    return category_revenue.withColumns(
        {
            "revenue_rank": F.row_number().over(rank_window),
            "revenue_share": ratio(F.col("revenue"), total_revenue),
            "cumulative_share": ratio(
                F.sum("revenue").over(rank_window), total_revenue
            ),
        }
    )


def category_trend(tables: Tables) -> DataFrame:
    """Return gap-filled monthly revenue per category, with month-over-month and year-over-year growth."""
    monthly_revenue = (
        sold_lines(tables)
        .groupBy("category_name", "month_start")
        .agg(total("subtotal").alias("revenue"))
    )
    # One row per category, with at most one map entry per calendar month.
    series = monthly_revenue.groupBy("category_name").agg(
        F.map_from_entries(F.collect_list(F.struct("month_start", "revenue"))).alias(
            "revenues"
        ),
        F.min(F.min("month_start")).over(Window.partitionBy()).alias("first_month"),
        F.max(F.max("month_start")).over(Window.partitionBy()).alias("last_month"),
    )
    month_spine = F.sequence("first_month", "last_month", F.expr("INTERVAL 1 MONTH"))

    def get_revenue(months_ago: int) -> Column:
        month = F.add_months("month_start", -months_ago)
        return F.when(
            month >= F.col("first_month"),
            coalesce_zero(F.try_element_at("revenues", month)),
        )

    def compute_growth(months: int) -> Column:
        return F.when(
            get_revenue(months) > 0,
            ratio(get_revenue(0) - get_revenue(months), get_revenue(months)),
        )

    return series.withColumn("month_start", F.explode(month_spine)).select(
        "category_name",
        "month_start",
        get_revenue(0).alias("revenue"),
        get_revenue(1).alias("previous_month_revenue"),
        get_revenue(12).alias("previous_year_revenue"),
        compute_growth(1).alias("month_growth"),
        compute_growth(12).alias("year_growth"),
    )


def buyer_sketches(tables: Tables) -> DataFrame:
    """Return the order line count and a HyperLogLog sketch of customer ids per category and month."""
    grouped_lines = sold_lines(tables).groupBy("category_name", "month_start")
    return grouped_lines.agg(
        F.count("*").alias("lines"),
        F.hll_sketch_agg("customer_id", SKETCH_BITS).alias("buyers"),
    )


def buyers_by_period(sketches: DataFrame) -> DataFrame:
    """Merge sketches into line counts and approximate distinct buyers per category by month, year and overall ('all')."""
    periods = F.array(
        F.date_format("month_start", "yyyy-MM"),
        F.date_format("month_start", "yyyy"),
        F.lit("all"),
    )
    return (
        sketches.withColumn("period", F.explode(periods))
        .groupBy("category_name", "period")
        .agg(
            F.sum("lines").alias("lines"),
            F.hll_sketch_estimate(F.hll_union_agg("buyers")).alias("approx_buyers"),
        )
    )
