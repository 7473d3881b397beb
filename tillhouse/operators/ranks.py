"""Exact order statistics that never sort a whole group in one task."""

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.storage.scratch import materialize


def add_cumulative_counts(
    histogram: DataFrame, group_col: str, value_col: str, count_col: str
) -> DataFrame:
    """Add cumulative and total non-null counts for `quantile` to a histogram with one row per group and value."""
    count_sum = F.sum(F.when(F.col(value_col).isNotNull(), F.col(count_col)))
    window = Window.partitionBy(group_col)
    return histogram.withColumns(
        {
            "_up_to": count_sum.over(window.orderBy(value_col)),
            "_all": count_sum.over(window),
        }
    )


def quantile(value_col: str, q: Fraction) -> Column:
    """Aggregate `add_cumulative_counts` output to the smallest value whose cumulative fraction is at least `q`."""
    return F.min(
        F.when(
            F.col("_up_to") * q.denominator >= F.col("_all") * q.numerator,
            F.col(value_col),
        )
    )


def add_ntile(
    df: DataFrame, order_cols: Sequence[str], num_buckets: int, output_col: str
) -> DataFrame:
    """Assign rows, sorted by `order_cols`, to zero-based buckets whose sizes differ by at most one.

    Unlike `ntile`, this sorts in parallel: a row's rank is its index within its partition plus the row count of all
    preceding partitions.
    """
    position_cols = {
        "_partition": F.spark_partition_id(),
        "_place": F.monotonically_increasing_id(),
    }
    ordered = materialize(df.orderBy(*order_cols).withColumns(position_cols))
    partition_stats = ordered.groupBy("_partition").agg(
        F.count("*").alias("size"), F.min("_place").alias("first")
    )
    # These global windows only process one row per partition.
    start = F.sum("size").over(Window.orderBy("_partition")) - F.col("size")
    offsets = partition_stats.select(
        "_partition",
        (start - F.col("first")).alias("_offset"),
        F.sum("size").over(Window.partitionBy()).alias("_all"),
    )
    bucket = F.expr(f"int((_place + _offset) * {num_buckets} DIV _all)")
    return ordered.join(offsets, "_partition").select(
        *df.columns, bucket.alias(output_col)
    )
