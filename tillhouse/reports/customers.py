"""Customer reports: segment value, cohort retention, RFM clustering and duplicate account detection."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.domain import UNKNOWN, Tables
from tillhouse.functions.dates import date_literal
from tillhouse.functions.numbers import ratio, total
from tillhouse.functions.text import ascii_lower
from tillhouse.operators.clustering import refine_clusters
from tillhouse.operators.graphs import connected_components
from tillhouse.operators.joins import skew_aware_join
from tillhouse.operators.ranks import add_ntile
from tillhouse.plans.snapshots import get_open_versions
from tillhouse.reports.sales import dated_orders
from tillhouse.storage.scratch import materialize, materialize_measured

RFM_MEASURES = ("recency", "frequency", "monetary")


def segment_overview(tables: Tables) -> DataFrame:
    """Aggregate customers, orders and value by RFM segment and loyalty tier, with subtotals and a grand total."""
    level = F.array(*map(F.lit, ("segment_tier", "segment", "tier", "all")))[
        F.grouping_id().cast("int")
    ]
    cube_df = (
        tables["mart_customer_rfm"]
        .cube("rfm_segment", "loyalty_tier")
        .agg(
            level.alias("level"),
            F.count("*").alias("customers"),
            F.sum("frequency").alias("orders"),
            total("monetary").alias("monetary"),
            F.avg("recency").alias("avg_recency"),
        )
    )
    share = ratio(
        F.col("customers"), F.sum("customers").over(Window.partitionBy("level"))
    )
    return cube_df.select(
        "level", *cube_df.drop("level").columns, share.alias("customer_share")
    )


def cohort_retention(tables: Tables) -> DataFrame:
    """Return monthly active customers, orders, revenue and retention for each first-order-month cohort."""
    monthly_df = (
        dated_orders(tables)
        .filter(F.col("customer_id").isNotNull())
        .groupBy("customer_id", F.trunc("full_date", "month").alias("month_start"))
        .agg(F.count("*").alias("orders"), F.sum("total_amount").alias("revenue"))
    )
    # In both windows a partition has at most one row per calendar month, so even the guest account causes no skew.
    cohort_month = F.min("month_start").over(Window.partitionBy("customer_id"))
    cohort_size = F.max("customers").over(Window.partitionBy("cohort_month"))
    return (
        monthly_df.withColumn("cohort_month", cohort_month)
        .groupBy(
            "cohort_month",
            F.months_between("month_start", "cohort_month")
            .cast("int")
            .alias("months_later"),
        )
        .agg(
            F.count("*").alias("customers"),
            F.sum("orders").alias("orders"),
            total("revenue").alias("revenue"),
        )
        .withColumn("retention", ratio(F.col("customers"), cohort_size))
    )


def rfm_clusters(tables: Tables, today: date, clusters: int = 4) -> DataFrame:
    """Cluster customers with k-means on the standardised logarithms of recency, frequency and monetary value.

    Only known customers with a dated order are included. Clusters are initialised from monetary value quantiles.
    """
    rfm_df = (
        get_open_versions(tables["bronze_orders"])
        .groupBy("customer_id")
        .agg(
            F.datediff(date_literal(today), F.max("order_created_at")).alias("recency"),
            F.count("*").alias("frequency"),
            total("total_amount").alias("monetary"),
        )
    )
    customers_df = rfm_df.dropna(subset="recency").join(
        tables["bronze_customers"], "customer_id", "left_semi"
    )
    log_features = {
        f"log_{name}": F.log1p(F.greatest(name, F.lit(0))) for name in RFM_MEASURES
    }
    features_df = add_ntile(
        customers_df, ["monetary", "customer_id"], clusters, "value_group"
    ).withColumns(log_features)
    stat_exprs = {
        f"{name}_{agg_fn.__name__}": agg_fn(name)
        for name in log_features
        for agg_fn in (F.mean, F.stddev_pop)
    }
    materialized_df, stats = materialize_measured(features_df, **stat_exprs)
    z_scores = {
        name: (F.col(name) - stats[f"{name}_mean"])
        / (stats[f"{name}_stddev_pop"] or 1.0)
        for name in log_features
    }
    scaled_df = materialized_df.withColumns(z_scores)
    cluster = refine_clusters(
        scaled_df, list(log_features), F.col("value_group"), clusters
    )
    return scaled_df.select("customer_id", *RFM_MEASURES, cluster.alias("cluster"))


def find_duplicate_groups(tables: Tables) -> DataFrame:
    """Group accounts that are connected, directly or transitively, by a shared email or phone number.

    The group id is the smallest customer id in the group. Each account is linked only to the smallest id sharing a
    value, not pairwise, so the edge count stays linear even for a placeholder number shared by millions of accounts.
    """
    customers_df = materialize(
        tables["bronze_customers"].select(
            "customer_id", "customer_email", "customer_phone"
        )
    )
    raw_contacts_df = customers_df.select(
        "customer_id", F.posexplode(F.array("customer_email", "customer_phone"))
    )
    value, is_email = F.trim("col"), F.col("pos") == 0
    contacts_df = raw_contacts_df.filter(~value.isin("", UNKNOWN)).select(
        "customer_id",
        is_email.alias("is_email"),
        F.when(is_email, ascii_lower(value)).otherwise(value).alias("value"),
    )
    contact_stats_df = contacts_df.groupBy("is_email", "value").agg(
        F.min("customer_id").alias("first"), F.count("*").alias("n")
    )
    edges_df = skew_aware_join(
        contacts_df, contact_stats_df.filter(F.col("n") > 1), ["is_email", "value"]
    ).select("customer_id", "first")

    members_df = connected_components(edges_df).toDF("customer_id", "group_id")
    sizes_df = members_df.groupBy("group_id").agg(
        (F.count("*") + 1).alias("group_size")
    )
    groups_df = skew_aware_join(members_df, sizes_df, "group_id").unionByName(
        sizes_df.withColumn("customer_id", F.col("group_id"))
    )
    return customers_df.join(groups_df, "customer_id", "left").select(
        "customer_id",
        F.coalesce("group_id", "customer_id").alias("group_id"),
        F.coalesce("group_size", F.lit(1)).alias("group_size"),
    )
