"""Skew-aware joins that keep partitions balanced when a single key holds a large share of the rows.

Adaptive query execution only splits a skewed join if both sides come directly from a shuffle. Here one side usually
comes from an aggregation or window on the join key, so hot keys are salted explicitly. A side is broadcast only
after a size check, and never if `spark.sql.autoBroadcastJoinThreshold` disables broadcasts.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.skew import (
    build_hot_key_condition,
    input_bytes,
    is_small,
    get_shuffle_partitions,
)

# Memory used by one id in a broadcast join's hash table.
BYTES_PER_ID = 64


def skew_aware_join(
    df: DataFrame,
    lookup: DataFrame,
    key: str | Sequence[str],
    how: str = "inner",
    skewed_like: DataFrame | None = None,
) -> DataFrame:
    """Inner or left join `df`, which may have hot keys, to `lookup`, which has one or a few rows per key.

    `lookup` is broadcast if its total input size is within Spark's threshold. Otherwise both sides are shuffled.
    """
    key = [key] if isinstance(key, str) else list(key)
    _require_same_types(df, lookup, key)
    if fits_broadcast(lookup):
        return df.join(F.broadcast(lookup), key, how)
    is_hot = build_hot_key_condition(df, key, skewed_like)
    return (
        df.join(lookup, key, how)
        if is_hot is None
        else _salted_join(df, lookup, key, how, is_hot)
    )


def join_one_to_many(parents: DataFrame, children: DataFrame, key: str) -> DataFrame:
    """Left join `parents` (one row per non-null key) to `children` (any number of rows per key)."""
    _require_same_types(children, parents, [key])
    is_hot = build_hot_key_condition(children, [key])
    if is_hot is None:
        return parents.join(children, key, "left")
    joined = _salted_join(
        children.withColumn("_child", F.lit(True)), parents, [key], "right", is_hot
    )
    # Hot keys always have children, so their unmatched rows are salted replicas rather than childless parents.
    return joined.filter(F.col("_child").isNotNull() | ~is_hot).drop("_child")


def filter_by_ids(df: DataFrame, ids: DataFrame) -> DataFrame:
    """Return the rows whose id is in `ids`, a DataFrame with a single numeric column.

    A batch usually references few ids of a large table. They are broadcast if they fit the threshold, so the
    table is filtered without a shuffle. A range filter on the ids lets Parquet skip row groups.
    """
    (id_col,) = ids.columns
    if is_small(df):
        return df.join(ids, id_col, "left_semi").select(*df.columns)
    num_ids, min_id, max_id = ids.agg(
        F.count(id_col), F.min(id_col), F.max(id_col)
    ).first()
    in_range = df.filter(F.col(id_col).between(min_id, max_id))
    if num_ids * BYTES_PER_ID <= _broadcast_threshold(ids):
        return in_range.join(F.broadcast(ids.dropna()), id_col, "left_semi").select(
            *df.columns
        )
    return skew_aware_join(in_range, ids.distinct(), id_col).select(*df.columns)


def fits_broadcast(df: DataFrame) -> bool:
    return input_bytes(df) <= _broadcast_threshold(df)


def _require_same_types(left: DataFrame, right: DataFrame, key: Sequence[str]) -> None:
    """Require matching join key types: hot keys are detected by hash, and a value's hash depends on its type."""
    for name in key:
        if (
            left.schema[name].dataType.simpleString()
            != right.schema[name].dataType.simpleString()
        ):
            raise TypeError(
                f"The join key {name} must have the same type on both sides."
            )


def _broadcast_threshold(df: DataFrame) -> int:
    setting = (
        df.sparkSession.conf.get("spark.sql.autoBroadcastJoinThreshold")
        .strip()
        .lower()
        .removesuffix("b")
    )
    number = setting.rstrip("kmgtp")
    return int(number) * 1024 ** " kmgtp".index(setting.removeprefix(number))


def _salted_join(
    df: DataFrame, lookup: DataFrame, key: list[str], how: str, is_hot: Column
) -> DataFrame:
    """Join with hot keys salted across all shuffle partitions, replicating their `lookup` rows for each salt."""
    num_salts = get_shuffle_partitions(df)
    hashable_cols = [
        name
        for name, dtype in df.dtypes
        if "map<" not in dtype and "variant" not in dtype
    ]
    # The salt is deterministic across task retries. Including the input partition id spreads even identical rows.
    salt = F.pmod(F.hash(F.spark_partition_id(), *hashable_cols), num_salts)
    salted = df.withColumn("_salt", F.when(is_hot, salt).otherwise(0))
    replicated = lookup.withColumn(
        "_salt",
        F.explode(F.sequence(F.lit(0), F.when(is_hot, num_salts - 1).otherwise(0))),
    )
    return salted.join(replicated, [*key, "_salt"], how).drop("_salt")
