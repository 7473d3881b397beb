"""SCD Type 2 history: build versions with validity intervals from repeated observations of a key."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.dates import timestamp_literal
from tillhouse.functions.keys import null_safe_equal
from tillhouse.operators.joins import skew_aware_join
from tillhouse.operators.sequences import KeyWindow, apply_skew_aware_window


def find_versions(
    df: DataFrame,
    key: str,
    ts_col: str,
    tracked_cols: Sequence[str],
    *,
    position: str | None = None,
    look_ahead: Sequence[str] = (),
    skewed_like: DataFrame | None = None,
) -> DataFrame:
    """Return each key's first row and every row where a tracked column differs from the previous row.

    Comparisons are null-safe, and rows with the same key and timestamp are assumed to be duplicates. `ts_col` must be
    non-null and becomes `valid_from`; `valid_to` is the start of the next version, or null for the current one.
    `position`, if given, names a column that numbers each key's versions from 1. For each column in `look_ahead`,
    `next_<column>` holds its value in the next version. Non-skewed keys need one shuffle and one sort.
    """
    lag_cols = {f"_previous_{name}": name for name in tracked_cols}
    is_new_version = F.col("_previous_time").isNull() | ~null_safe_equal(
        tracked_cols, list(lag_cols)
    )

    def build_versions(observations: DataFrame, window: KeyWindow) -> DataFrame:
        lagged = window.with_previous(
            window.without_copies(observations), _previous_time=ts_col, **lag_cols
        )
        changes = lagged.filter(is_new_version).drop("_previous_time", *lag_cols)
        if position:
            changes = window.with_position(changes, position)
        return window.with_next(
            changes, valid_to=ts_col, **{f"next_{name}": name for name in look_ahead}
        )

    return apply_skew_aware_window(
        df, [key], [ts_col], build_versions, skewed_like
    ).withColumnRenamed(ts_col, "valid_from")


def extend_versions(
    history: DataFrame,
    df: DataFrame,
    key: str,
    ts_col: str,
    tracked_cols: Sequence[str],
) -> DataFrame:
    """Return the versions that the new observations in `df` close or open in `history`.

    Every row in `df` must be later than its key's current version. Keys with no new rows keep their version open.
    """
    current = (
        history.filter(F.col("valid_to").isNull())
        .withColumnRenamed("valid_from", ts_col)
        .select(*df.columns)
    )
    observations = current.withColumn("_new", F.lit(False)).unionByName(
        df.withColumn("_new", F.lit(True))
    )
    versions = find_versions(observations, key, ts_col, tracked_cols, skewed_like=df)
    return versions.filter(F.col("_new") | F.col("valid_to").isNotNull()).drop("_new")


def replay_versions(
    history: DataFrame,
    df: DataFrame,
    key: str,
    ts_col: str,
    tracked_cols: Sequence[str],
    since: datetime,
) -> DataFrame:
    """Recompute the versions valid at or after `since`, given the observations after that time in `df`.

    Versions in `history` also count as observations, so they are preserved even if their source rows were purged.
    """
    overlapping = history.filter(
        F.col("valid_to").isNull() | (F.col("valid_to") > timestamp_literal(since))
    )
    retained = overlapping.withColumnRenamed("valid_from", ts_col).join(
        df.select(key, ts_col), [key, ts_col], "left_anti"
    )
    return find_versions(
        df.unionByName(retained.select(df.columns)),
        key,
        ts_col,
        tracked_cols,
        skewed_like=df,
    )


def join_as_of(
    df: DataFrame, states: DataFrame, key: str, ts_col: str, valid_from_col: str
) -> DataFrame:
    """Join each row to the attributes of the state that was valid for its key as of `ts_col`.

    Uses the state with the latest `valid_from_col` at or before that time, or the key's earliest if all are later.
    The added columns are null if the key has no match, or if the key or timestamp is null. Both inputs are unioned
    and windowed by time, which avoids a many-to-many join.
    """
    attrs = states.drop(key, valid_from_col).columns
    versions = states.select(
        key,
        F.col(valid_from_col).alias(ts_col),
        F.struct(valid_from_col, *attrs).alias("_state"),
    )
    initial = (
        versions.groupBy(key)
        .agg(F.min("_state").alias("_state"))
        .withColumn(ts_col, timestamp_literal(datetime.min))
    )
    lookups = df.select(key, ts_col).dropna().withColumn("_state", F.lit(None))
    events = versions.unionByName(initial).unionByName(lookups)

    def forward_fill(subset: DataFrame, window: KeyWindow) -> DataFrame:
        deduplicated = subset.groupBy(*subset.drop("_state").columns).agg(
            F.max("_state").alias("_state")
        )
        return window.with_running(deduplicated, "_state", F.max)

    filled = apply_skew_aware_window(
        events, [key], [ts_col], forward_fill, skewed_like=versions.unionByName(lookups)
    )
    return skew_aware_join(df, filled, [key, ts_col], "left").select(
        *df.columns, *(f"_state.{name}" for name in attrs)
    )
