"""Streaming jobs that maintain running sales totals from orders and order lines."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.numbers import coalesce_zero, total
from tillhouse.functions.text import coalesce_unknown
from tillhouse.sources.schemas import ORDER_ITEMS, ORDERS
from tillhouse.storage.table import Table
from tillhouse.streaming.job import StreamJob, is_new_batch


class DailySales(StreamJob):
    """Aggregate order count and revenue by order day and status, using only the latest extract of each order.

    Streaming aggregations do not support retractions, so for each order in a micro-batch, the previous contribution
    is subtracted from the stored totals and the current one is added.
    """

    reads = (ORDERS,)

    def _plan(self, orders: DataFrame) -> DataFrame:
        day = F.to_date("order_date").alias("order_day")
        status = F.trim("status").alias("order_status")
        return orders.select(
            "order_id",
            F.struct(day, status, "total_amount").alias("sale"),
            "extracted_at",
        )

    def _write(self, batch_df: DataFrame, batch_id: int) -> None:
        target = self._result()
        if not is_new_batch(target, batch_id):
            return
        sales_by_sign = F.create_map(
            F.lit(-1), F.col("before"), F.lit(1), F.col("sale")
        )
        orders = self._newest_sales(batch_df, batch_id)
        deltas = orders.select(F.explode(sales_by_sign).alias("sign", "sale")).select(
            "sale.order_day",
            "sale.order_status",
            F.col("sign").alias("total_orders"),
            (F.col("sign") * F.col("sale.total_amount")).alias("total_revenue"),
        )
        updated_totals = (
            _union_with_stored(deltas.dropna(subset="order_day"), target)
            .groupBy("order_day", "order_status")
            .agg(
                F.sum("total_orders").alias("total_orders"),
                total("total_revenue").alias("total_revenue"),
            )
        )
        target.replace(updated_totals.filter(F.col("total_orders") > 0), batch=batch_id)

    def _newest_sales(self, batch_df: DataFrame, batch_id: int) -> DataFrame:
        """Upsert and return one log row per order in the batch: its latest `sale` and pre-batch value (`before`)."""
        log_table = self._log()
        order_ids = batch_df.select("order_id")
        if is_new_batch(log_table, batch_id):
            sales = batch_df.withColumn("before", F.when(F.lit(False), F.col("sale")))
            if log_table.exists:
                sales = sales.unionByName(
                    log_table.read(only=order_ids).withColumn("before", F.col("sale"))
                )
            agg_exprs = (
                F.max_by("sale", "extracted_at"),
                F.max("extracted_at"),
                F.max("before"),
            )
            log_table.upsert(
                sales.groupBy("order_id").agg(*agg_exprs).toDF(*sales.columns),
                ["order_id"],
                batch=batch_id,
            )
        return log_table.read(only=order_ids)


class CategoryRevenue(StreamJob):
    """Aggregate lines, units and revenue by day and category. `categories` maps `product_id` to `category_name`."""

    reads = (ORDER_ITEMS,)

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        categories: DataFrame,
        free_after: timedelta | None = None,
    ):
        super().__init__(spark, location, free_after)
        self._categories = categories

    def _plan(self, order_lines: DataFrame) -> DataFrame:
        sale_day = F.to_date(F.coalesce("updated_at", "extracted_at")).alias("sale_day")
        return order_lines.select(sale_day, "product_id", "quantity", "subtotal")

    def _write(self, batch_df: DataFrame, batch_id: int) -> None:
        target = self._result()
        if not is_new_batch(target, batch_id):
            return
        # Pre-aggregate to one row per product and day so that best-selling products do not skew the join.
        product_sales = batch_df.groupBy("sale_day", "product_id").agg(
            F.count("*").alias("lines"),
            F.sum("quantity").alias("units"),
            F.sum("subtotal").alias("revenue"),
        )
        categorised = product_sales.join(self._categories, "product_id", "left").drop(
            "product_id"
        )
        updated_totals = (
            _union_with_stored(
                categorised.withColumn(
                    "category_name", coalesce_unknown("category_name")
                ),
                target,
            )
            .groupBy("sale_day", "category_name")
            .agg(
                F.sum("lines").alias("lines"),
                coalesce_zero(F.sum("units")).alias("units"),
                total("revenue").alias("revenue"),
            )
        )
        target.replace(updated_totals, batch=batch_id)


def _union_with_stored(deltas: DataFrame, target: Table) -> DataFrame:
    return target.read().unionByName(deltas) if target.exists else deltas
