"""Checks that compare consecutive rows in time order to find overlapping ranges and date gaps."""

from collections.abc import Sequence
from operator import eq, le, lt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.operators.sequences import KeyWindow, apply_skew_aware_window

# For each gap rule, the comparison that must hold between a range's end and the next range's start.
GAP_RULES = {"allowed": le, "not_allowed": eq, "required": lt}


def add_next_start(
    df: DataFrame,
    key: Sequence[str],
    start_col: str,
    end_col: str,
    skewed_like: DataFrame | None = None,
) -> DataFrame:
    """Return each range's key, bounds and the `next_start` within its key. Rows with a null bound are dropped."""

    def apply_lead(ranges_df: DataFrame, window: KeyWindow) -> DataFrame:
        return window.with_next(ranges_df, next_start=start_col)

    bounded_df = df.select(*key, start_col, end_col).dropna(subset=[start_col, end_col])
    return apply_skew_aware_window(
        bounded_df, key, [start_col, end_col], apply_lead, skewed_like
    )


def violates_range_rule(start_col: str, end_col: str, gaps: str) -> Column:
    """Return a condition matching ranges from `add_next_start` that are empty, inverted or violate the gap rule."""
    if gaps not in GAP_RULES:
        raise ValueError(f"gaps must be one of {', '.join(GAP_RULES)}, not {gaps!r}")
    satisfies_gap_rule = F.col("next_start").isNull() | GAP_RULES[gaps](
        F.col(end_col), F.col("next_start")
    )
    return (F.col(start_col) >= F.col(end_col)) | ~satisfies_gap_rule


def find_invalid_ranges(
    df: DataFrame,
    key: Sequence[str],
    start_col: str,
    end_col: str,
    gaps: str = "allowed",
) -> DataFrame:
    """Return the ranges that are empty, inverted or violate the gap rule, each with its `next_start`."""
    return add_next_start(df, key, start_col, end_col).filter(
        violates_range_rule(start_col, end_col, gaps)
    )


def find_date_gaps(dates_df: DataFrame) -> DataFrame:
    """Return each pair of consecutive `date` values within a `series` that are more than one day apart."""
    # Dates are deduplicated first, so the window processes one row per series and date.
    prev_date = F.lag("date").over(Window.partitionBy("series").orderBy("date"))
    date_pairs_df = (
        dates_df.dropna()
        .distinct()
        .select("series", prev_date.alias("prev_date"), "date")
    )
    return date_pairs_df.withColumn("gap_days", F.datediff("date", "prev_date")).filter(
        F.col("gap_days") > 1
    )
