"""Report entry points that read directly from the sources. Each takes a session and the folder of source tables."""

import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.domain import PRESENT
from tillhouse.reports import customers, grocery, orders, products, sales, service
from tillhouse.reports.reorder_model import ReorderModel, fit_reorder_model
from tillhouse.sources import Sources
from tillhouse.sources.grocery import GroceryTables
from tillhouse.sources.schemas import ORDERS
from tillhouse.sources.shop import ShopExtracts
from tillhouse.storage.scratch import create_scratch_folder
from tillhouse.storage.table import Table
from tillhouse.warehouse import Preview


def sales_overview(spark: SparkSession, folder: str) -> DataFrame:
    """Return daily revenue with its 7-day, 30-day, month-to-date and year-to-date totals, and active customers."""
    return sales.daily_sales_overview(_shop(spark, folder))


def category_revenue_contribution(spark: SparkSession, folder: str) -> DataFrame:
    """Rank categories by revenue, with their individual and cumulative revenue shares."""
    return sales.category_contribution(_shop(spark, folder))


def category_monthly_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Return gap-filled monthly revenue per category, with month-over-month and year-over-year growth."""
    return sales.category_trend(_shop(spark, folder))


def approx_category_buyers(spark: SparkSession, folder: str) -> DataFrame:
    """Write a buyer sketch per category and month, then estimate monthly, yearly and all-time distinct buyers."""
    sketch_table = Table(
        spark,
        f"{create_scratch_folder(spark, 'warehouse').path}/gold/category_buyer_sketches",
    )
    sketch_table.replace(sales.buyer_sketches(_shop(spark, folder)))
    return sales.buyers_by_period(sketch_table.read())


def order_backlog_as_of(spark: SparkSession, folder: str) -> DataFrame:
    """Return the order count and total amount per status at the start of each day of the order history."""
    return orders.daily_backlog(_shop(spark, folder), PRESENT.date())


def order_status_transitions(spark: SparkSession, folder: str) -> DataFrame:
    """Return order counts per status transition and the hours spent in the previous status."""
    return orders.status_transitions(_status_log(spark, folder))


def warehouse_lead_times(spark: SparkSession, folder: str) -> DataFrame:
    """Return fulfilment hours per shipping warehouse, to identify slow warehouses."""
    return orders.lead_times_by_warehouse(
        _status_log(spark, folder), _shop(spark, folder)
    )


def approx_lead_time_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Return the approximate median, 90th and 99th percentile of delivery lead time, per month and overall."""
    return orders.lead_time_quantiles(_status_log(spark, folder))


def payment_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Return overpaid and underpaid orders, and payments with no matching order."""
    return orders.payment_findings(_shop(spark, folder))


def carrier_transit_times(spark: SparkSession, folder: str) -> DataFrame:
    """Return dispatched and delivered shipment counts and transit hours per carrier."""
    return service.transit_times(_shop(spark, folder))


def return_decision_times(spark: SparkSession, folder: str) -> DataFrame:
    """Count filed and decided returns per reason, with the hours to a decision."""
    return service.return_decision_times(_shop(spark, folder))


def payment_refund_times(spark: SparkSession, folder: str) -> DataFrame:
    """Count successful and subsequently refunded payments per method, with the hours to a refund."""
    return service.refund_times(_shop(spark, folder))


def top_products_by_category(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ten best-selling products in each shop category and grocery department."""
    return products.best_sellers(_preview_all_sources(spark, folder))


def supplier_return_scorecard(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each supplier's sales and order return rate."""
    return products.supplier_scorecard(_shop(spark, folder))


def category_hierarchy(spark: SparkSession, folder: str) -> DataFrame:
    """Flatten the category hierarchy into roots, depths and paths, flagging orphans and cycles."""
    return products.category_hierarchy(_shop(spark, folder))


def category_tree_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Roll up revenue and distinct orders over the category hierarchy."""
    return products.category_tree_revenue(_shop(spark, folder))


def customer_segment_overview(spark: SparkSession, folder: str) -> DataFrame:
    """Return the size and value of each RFM segment and loyalty tier, with subtotals."""
    return customers.segment_overview(_shop(spark, folder))


def customer_cohort_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Return monthly retention and revenue per customer cohort, defined by first order month."""
    return customers.cohort_retention(_shop(spark, folder))


def customer_rfm_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster customers into four segments, as an alternative to the fixed RFM rules."""
    return customers.rfm_clusters(_shop(spark, folder), PRESENT.date())


def customer_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each account to a duplicate group linked by shared emails and phone numbers."""
    return customers.find_duplicate_groups(_shop(spark, folder))


def grocery_reorder_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Return line, order and user counts, reorder rate and mean cart position per grocery department and aisle."""
    return grocery.reorder_rates(_preview_all_sources(spark, folder))


def grocery_basket_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Return grocery product pairs that are bought together in at least 1 in 2,000 baskets."""
    return grocery.bought_together(_preview_all_sources(spark, folder))


def grocery_reorder_model(spark: SparkSession, folder: str) -> DataFrame:
    """Predict reorder probability per grocery user and previously bought product. Print holdout metrics to stderr."""
    model = _reorder_model(spark, folder)
    for predictor, row_count, roc_auc, log_loss in model.holdout_quality().collect():
        print(
            f"Holdout quality of {predictor} on {row_count} rows: ROC AUC {roc_auc}, log loss {log_loss}",
            file=sys.stderr,
        )
    return model.predictions()


def grocery_reorder_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Evaluate the reorder model against two baselines on the holdout users."""
    return _reorder_model(spark, folder).holdout_quality()


def _reorder_model(spark: SparkSession, folder: str) -> ReorderModel:
    source = GroceryTables(spark, folder)
    return fit_reorder_model(source.read("orders"), source.all_basket_lines())


def _status_log(spark: SparkSession, folder: str) -> DataFrame:
    extracts = (
        ShopExtracts(spark, folder)
        .extracts(ORDERS)
        .select("order_id", F.trim("status"), "extracted_at")
    )
    return extracts.toDF("natural_order_id", "order_status", "valid_from")


def _shop(spark: SparkSession, folder: str) -> Preview:
    return Preview(Sources.shop_only(spark, folder), PRESENT)


def _preview_all_sources(spark: SparkSession, folder: str) -> Preview:
    return Preview(Sources.from_folder(spark, folder), PRESENT)
