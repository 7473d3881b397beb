"""Product and category reports for merchandising and procurement."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.domain import GROCERY_SOURCE, SHOP_SOURCE, Tables
from tillhouse.functions.numbers import TOTAL_TYPE, ratio, total, fill_nulls_with_zero
from tillhouse.operators.graphs import ancestor_chains
from tillhouse.operators.joins import skew_aware_join
from tillhouse.operators.sets import labelled_union
from tillhouse.operators.skew import repartition_unless_skewed
from tillhouse.plans.facts import line_aggregates
from tillhouse.plans.marts import filter_approved_returns
from tillhouse.reports.grocery import basket_lines


def best_sellers(tables: Tables, top_n: int = 10) -> DataFrame:
    """Return the `top_n` products per source and category, ranked by revenue, then units, then lowest product id."""
    shop_grouped = (
        tables["bronze_order_items"]
        .groupBy("order_id", "product_id")
        .agg(*line_aggregates())
        .groupBy("product_id")
    )
    grocery_grouped = basket_lines(tables).groupBy("product_id")
    sales_by_source = {
        SHOP_SOURCE: shop_grouped.agg(
            F.sum("quantity").alias("units"), total("total_price").alias("revenue")
        ),
        GROCERY_SOURCE: grocery_grouped.agg(
            F.count_distinct("order_id").alias("units"),
            F.lit(0).cast(TOTAL_TYPE).alias("revenue"),
        ),
    }
    product_sales = labelled_union("_source_system", sales_by_source).filter(
        F.col("units") > 0
    )
    products = tables["dim_products"].withColumn(
        "product_id", F.col("natural_product_id").cast("bigint")
    )
    # Spark also applies the rank limit before the shuffle, so even a large category shuffles only its top rows.
    category_window = Window.partitionBy("_source_system", "category_name")
    sales_rank = F.row_number().over(
        category_window.orderBy(F.desc("revenue"), F.desc("units"), "product_id")
    )
    ranked = products.join(product_sales, ["_source_system", "product_id"]).select(
        "_source_system",
        "category_name",
        sales_rank.alias("position"),
        "product_id",
        "product_name",
        "units",
        "revenue",
    )
    return ranked.filter(F.col("position") <= top_n)


def supplier_scorecard(tables: Tables) -> DataFrame:
    """Return each supplier's product count, revenue, and counts of returned and defective orders with its products."""
    products = tables["bronze_products"].select("product_id", "supplier_id")
    lines = tables["bronze_order_items"].select("order_id", "product_id", "subtotal")
    per_order = (
        skew_aware_join(lines, products, "product_id")
        .groupBy("supplier_id", F.col("order_id").alias("natural_order_id"))
        .agg(F.sum("subtotal").alias("revenue"))
    )
    returned_orders = (
        filter_approved_returns(tables["fact_returns"])
        .groupBy("natural_order_id")
        .agg(F.count_if(F.col("return_reason") == "DEFECTIVE").alias("defects"))
    )
    sales = (
        per_order.join(returned_orders, "natural_order_id", "left")
        .groupBy("supplier_id")
        .agg(
            total("revenue").alias("revenue"),
            F.count("natural_order_id").alias("orders"),
            F.count("defects").alias("returned_orders"),
            F.count_if(F.col("defects") > 0).alias("defective_orders"),
        )
    )
    product_counts = products.groupBy("supplier_id").agg(F.count("*").alias("products"))
    suppliers = tables["dim_suppliers"].withColumnRenamed(
        "natural_supplier_id", "supplier_id"
    )
    metrics = suppliers.join(product_counts, "supplier_id", "left").join(
        sales, "supplier_id", "left"
    )
    return metrics.select(
        "supplier_id",
        "supplier_name",
        *fill_nulls_with_zero(
            "products", "revenue", "orders", "returned_orders", "defective_orders"
        ),
        ratio(F.col("returned_orders"), F.col("orders")).alias("return_rate"),
    )


def category_hierarchy(tables: Tables) -> DataFrame:
    """Return each category's root, depth and path from the root. All are null if its ancestor chain has a cycle."""
    path = F.when(F.col("state") != "loop", F.reverse("chain"))
    return _category_ancestors(tables).select(
        "category_id",
        "state",
        path[0].alias("root_id"),
        (F.array_size(path) - 1).alias("depth"),
        path.alias("path"),
    )


def category_tree_revenue(tables: Tables) -> DataFrame:
    """Return each category's own revenue, plus revenue and distinct orders rolled up over its subtree."""
    ancestors = _category_ancestors(tables).select(
        "category_id", F.explode("chain").alias("ancestor")
    )
    lines = tables["bronze_order_items"].select("order_id", "product_id", "subtotal")
    categorised_lines = skew_aware_join(
        lines,
        tables["bronze_products"].select("product_id", "category_id"),
        "product_id",
    )
    category_revenue = categorised_lines.groupBy("category_id").agg(
        F.sum("subtotal").alias("revenue")
    )
    subtrees = (
        ancestors.join(category_revenue, "category_id", "left")
        .groupBy("ancestor")
        .agg(
            F.count("*").alias("subtree_categories"),
            total(
                F.when(F.col("category_id") == F.col("ancestor"), F.col("revenue"))
            ).alias("own_revenue"),
            total("revenue").alias("subtree_revenue"),
        )
    )
    # Unlike revenue, distinct order counts are not additive. Repartitioning by order before the join fans out each
    # line to its ancestors lets every task count distinct orders locally.
    partitioned_lines = repartition_unless_skewed(
        categorised_lines.select("order_id", "category_id"),
        "order_id",
        skewed_like=lines,
    )
    ancestor_lines = skew_aware_join(partitioned_lines, ancestors, "category_id")
    order_counts = ancestor_lines.groupBy("ancestor").agg(
        F.count_distinct("order_id").alias("subtree_orders")
    )
    metrics = subtrees.join(order_counts, "ancestor", "left").select(
        *subtrees.columns, *fill_nulls_with_zero("subtree_orders")
    )
    return metrics.withColumnRenamed("ancestor", "category_id")


def _category_ancestors(tables: Tables) -> DataFrame:
    nodes = (
        tables["bronze_categories"]
        .select("entity_id", "parent_category_id")
        .toDF("id", "parent")
    )
    return ancestor_chains(nodes).withColumnRenamed("id", "category_id")
