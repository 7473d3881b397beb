"""Market basket analysis: frequent item pairs."""

import math
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.joins import skew_aware_join
from tillhouse.operators.skew import get_shuffle_partitions
from tillhouse.storage.scratch import materialize

# Baskets with more frequent items than this are split across tasks in chunks of this size.
STRIP_WIDTH = 256


def find_frequent_pairs(
    lines: DataFrame, min_baskets: int, min_support: Fraction
) -> DataFrame:
    """Find the item pairs `a` < `b` in (basket, item) rows that meet both `min_baskets` and `min_support`.

    Counts are exact and baskets are never truncated. Both items of a frequent pair must be frequent themselves, and
    there are at most (mean basket size / `min_support`) such items, regardless of the number of baskets. This bounds
    both the item list per basket and each task's partial aggregation of pair counts before the shuffle.
    """
    lines = materialize(lines.toDF("basket", "item").distinct())
    num_baskets, max_basket_size = (
        lines.groupBy("basket").count().agg(F.count("*"), F.max("count")).first()
    )
    threshold = max(min_baskets, math.ceil(num_baskets * min_support))
    freq_items = lines.groupBy("item").count().filter(F.col("count") >= threshold)

    baskets = (
        skew_aware_join(lines, freq_items, "item")
        .groupBy("basket")
        .agg(F.collect_list("item").alias("items"))
    )
    chunk_starts = F.explode(
        F.sequence(F.lit(1), F.size("items"), F.lit(STRIP_WIDTH))
    ).alias("start")
    chunks = baskets.select(
        "basket", F.sort_array("items").alias("items"), chunk_starts
    )
    if (max_basket_size or 0) > STRIP_WIDTH:
        # Set the partition count explicitly to prevent coalescing: these rows are small but expensive to process.
        chunks = chunks.repartition(get_shuffle_partitions(lines), "basket", "start")
    items_a = chunks.select(
        "items",
        "start",
        F.posexplode(F.slice("items", "start", STRIP_WIDTH)).alias("step", "a"),
    )
    later_items = F.slice("items", F.col("start") + F.col("step") + 1, F.size("items"))
    pairs = (
        items_a.select("a", F.explode(later_items).alias("b"))
        .groupBy("a", "b")
        .agg(F.count("*").alias("baskets"))
    )

    pair_count = F.col("baskets")
    count_a = F.col("with_a")
    count_b = F.col("with_b")
    return (
        pairs.filter(pair_count >= threshold)
        .join(freq_items.toDF("a", "with_a"), "a")
        .join(freq_items.toDF("b", "with_b"), "b")
        .select(
            "a",
            "b",
            "baskets",
            (pair_count / num_baskets).alias("support"),
            (pair_count / count_a).alias("confidence_a_to_b"),
            (pair_count / count_b).alias("confidence_b_to_a"),
            (pair_count / count_a / (count_b / num_baskets)).alias("lift"),
        )
    )
