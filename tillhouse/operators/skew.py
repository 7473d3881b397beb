"""Input size estimation and hot key detection, to find data that would overload a single task.

The results only select between two exact join or window strategies, so estimates are sufficient.
Three session configs control the thresholds:

- `spark.tillhouse.skew.hotRows`: a key with more rows than this is hot.
- `spark.tillhouse.skew.minBytes`: smaller inputs skip skew detection, since none of their keys can slow a task.
- `spark.tillhouse.skew.taskRows`: target number of rows per task for sorts and aggregations.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

HOT_KEY_MIN_ROWS = 100_000
MIN_BYTES = 6 * 1024 * 1024
ROWS_PER_TASK = 500_000
# Expected sample count for a key at the hot key threshold, which gives a sampling error of about 10%.
SAMPLES_PER_HOT_KEY = 100
# Maximum hot keys to split per shuffle partition. Any other key holds under a quarter of an average partition's rows.
HOT_KEYS_PER_PARTITION = 4
UNKNOWN_BYTES = 2**63 - 1


def input_bytes(rows: DataFrame) -> int:
    """Return the total size of the sources of `rows`, or at least `UNKNOWN_BYTES` if any size is unknown."""
    return sum(int(leaf.stats().sizeInBytes()) for leaf in _get_plan_leaves(rows))


def get_rows_per_task(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.tillhouse.skew.taskRows", str(ROWS_PER_TASK)))


def estimate_task_count(*dfs: DataFrame) -> int:
    """Estimate the number of tasks needed for `dfs` from the row counts of their sources.

    Byte size is misleading: a row that takes two bytes in Parquet may take hundreds to sort. Counts come from the
    Parquet footers.
    """
    spark = dfs[0].sparkSession
    dataset = getattr(spark._jvm, "org.apache.spark.sql.classic.Dataset")
    num_rows = sum(
        dataset.ofRows(spark._jsparkSession, leaf).count()
        for df in dfs
        for leaf in _get_plan_leaves(df)
    )
    return get_task_count_for_rows(spark, num_rows)


def get_task_count_for_rows(spark: SparkSession, num_rows: int) -> int:
    """Return the task count for `num_rows`. Tasks may shrink to a quarter of the target size to use available cores."""
    task_rows = get_rows_per_task(spark)
    return max(
        1,
        math.ceil(num_rows / task_rows),
        min(4 * num_rows // task_rows, spark.sparkContext.defaultParallelism),
    )


def is_small(rows: DataFrame) -> bool:
    return input_bytes(rows) < int(
        rows.sparkSession.conf.get("spark.tillhouse.skew.minBytes", str(MIN_BYTES))
    )


def build_hot_key_condition(
    rows: DataFrame, key: Sequence[str], skewed_like: DataFrame | None = None
) -> Column | None:
    """Return a predicate matching the hot values of `key` in `rows`, including null, or None if there are none.

    Costs one scan of the key columns. If computing `rows` requires a shuffle, pass its stored source as
    `skewed_like` to sample that instead.
    """
    source = rows if skewed_like is None else skewed_like
    if is_small(source):
        return None
    threshold = int(
        rows.sparkSession.conf.get(
            "spark.tillhouse.skew.hotRows", str(HOT_KEY_MIN_ROWS)
        )
    )
    fraction = min(1.0, SAMPLES_PER_HOT_KEY / threshold)
    key_hash = F.xxhash64(*key)
    counts = (
        source.select(*key)
        .sample(fraction, seed=0)
        .groupBy(key_hash.alias("fingerprint"))
        .count()
    )
    frequent_keys = counts.filter(F.col("count") > threshold * fraction).orderBy(
        F.desc("count")
    )
    hot_keys = frequent_keys.take(HOT_KEYS_PER_PARTITION * get_shuffle_partitions(rows))
    return key_hash.isin([row.fingerprint for row in hot_keys]) if hot_keys else None


def copartition_by_key(key: str, *dfs: DataFrame) -> list[DataFrame]:
    """Co-partition `dfs` by `key`, deriving the partition count from their combined row count.

    By default, Spark coalesces partitions by compressed size, which can give one task millions of narrow rows.
    """
    if all(map(is_small, dfs)) or sum(map(input_bytes, dfs)) >= UNKNOWN_BYTES:
        return [df.repartition(key) for df in dfs]
    num_partitions = estimate_task_count(*dfs)
    return [df.repartition(num_partitions, key) for df in dfs]


def repartition_unless_skewed(
    rows: DataFrame, key: str, skewed_like: DataFrame | None = None
) -> DataFrame:
    """Repartition by `key` so that downstream aggregations and joins whose keys include it share one shuffle.

    If any key is hot, return `rows` unchanged and rely on partial aggregation to reduce the data before each shuffle.
    """
    return (
        copartition_by_key(key, rows)[0]
        if build_hot_key_condition(rows, [key], skewed_like) is None
        else rows
    )


def get_shuffle_partitions(rows: DataFrame) -> int:
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _get_plan_leaves(rows: DataFrame) -> list:
    leaves = rows._jdf.queryExecution().analyzed().collectLeaves()
    return [leaves.apply(i) for i in range(leaves.size())]
