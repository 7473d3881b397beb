"""One wide row per order line, with product and customer attributes as of the order time."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.numbers import AMOUNT_TYPE
from tillhouse.operators.history import join_as_of
from tillhouse.operators.joins import skew_aware_join
from tillhouse.plans.snapshots import get_open_versions
from tillhouse.storage.scratch import materialize


def lines_as_sold(
    lines: DataFrame,
    order_versions: DataFrame,
    categories: DataFrame,
    suppliers: DataFrame,
    product_extracts: DataFrame,
    customer_extracts: DataFrame,
) -> DataFrame:
    """Enrich order lines with point-in-time product and customer attributes.

    Bronze stores only the current state of products and customers, so their history comes from the extracts.
    No line is dropped or duplicated, and unmatched attributes are null. Category and supplier names are current values.
    """
    orders_df = get_open_versions(order_versions).select(
        "order_id",
        "customer_id",
        F.col("order_created_at").alias("order_date"),
        F.trim("order_status").alias("status"),
    )
    tier_history_df = customer_extracts.select(
        "customer_id", "extracted_at", F.trim("loyalty_tier").alias("loyalty_tier")
    )
    orders_df = join_as_of(
        materialize(orders_df),
        tier_history_df,
        "customer_id",
        "order_date",
        "extracted_at",
    )
    lines = lines.select("order_id", "product_id", "quantity", "unit_price", "subtotal")
    product_history_df = product_extracts.select(
        "product_id", "extracted_at", "price", "category_id", "supplier_id"
    )
    lines_with_orders_df = materialize(
        skew_aware_join(lines, orders_df, "order_id", "left")
    )
    enriched_df = join_as_of(
        lines_with_orders_df,
        product_history_df,
        "product_id",
        "order_date",
        "extracted_at",
    )
    for entity, lookup_df in (("category", categories), ("supplier", suppliers)):
        names_df = lookup_df.select("entity_id", F.trim("name")).toDF(
            f"{entity}_id", f"{entity}_name"
        )
        enriched_df = skew_aware_join(enriched_df, names_df, f"{entity}_id", "left")
    return enriched_df.select(
        *lines.columns,
        "customer_id",
        "order_date",
        F.col("status").alias("order_status"),
        "loyalty_tier",
        F.col("price").cast(AMOUNT_TYPE).alias("list_price"),
        "category_id",
        "category_name",
        "supplier_id",
        "supplier_name",
    )
