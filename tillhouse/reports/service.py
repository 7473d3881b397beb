"""Service-level reports from the event logs: transit, return decision and refund times."""

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.domain import Tables
from tillhouse.functions.dates import elapsed_seconds, seconds_to_hours
from tillhouse.functions.numbers import coalesce_zero, ratio
from tillhouse.operators.joins import join_one_to_many
from tillhouse.operators.ranks import quantile, add_cumulative_counts


def transit_times(tables: Tables) -> DataFrame:
    """Summarise the hours from a shipment entering transit to its delivery, per carrier."""
    return status_durations(
        tables["fact_shipment_history"],
        "shipment",
        "carrier",
        "IN_TRANSIT",
        ["DELIVERED"],
    )


def return_decision_times(tables: Tables) -> DataFrame:
    """Summarise the hours a return is pending before approval or rejection, per return reason."""
    return status_durations(
        tables["fact_returns_history"],
        "return",
        "return_reason",
        "PENDING",
        ["APPROVED", "REJECTED"],
    )


def refund_times(tables: Tables) -> DataFrame:
    """Summarise refund counts and the hours from successful payment to refund, per payment method."""
    return status_durations(
        tables["fact_payment_history"],
        "payment",
        "payment_method",
        "SUCCESS",
        ["REFUNDED"],
    )


def status_durations(
    history: DataFrame,
    entity: str,
    group_col: str,
    start_status: str,
    end_statuses: Sequence[str],
) -> DataFrame:
    """Return `started` and `finished` counts and the mean, median and 90th percentile duration in hours per group.

    An entity starts when it first reaches `start_status` and finishes when it next reaches any of `end_statuses`. It
    is grouped by the `group_col` value of its latest version. Durations are floored to whole seconds, so the quantiles
    come from a histogram whose size is bounded by the longest duration rather than the number of entities.
    """
    key_col = f"natural_{entity}_id"
    status = F.col(f"{entity}_status")
    valid_from = F.col("valid_from")
    start_times = history.groupBy(key_col).agg(
        F.max_by(group_col, valid_from).alias(group_col),
        F.min(F.when(status == start_status, valid_from)).alias("started_at"),
    )
    end_events = history.filter(status.isin(*end_statuses)).select(key_col, valid_from)
    duration = F.floor(elapsed_seconds(F.col("started_at"), valid_from)).cast("bigint")
    grouped_events = join_one_to_many(
        start_times.dropna(subset="started_at"), end_events, key_col
    ).groupBy(key_col, group_col)
    histogram = (
        grouped_events.agg(F.min(F.when(duration >= 0, duration)).alias("seconds"))
        .groupBy(group_col, "seconds")
        .count()
    )
    finished_count = coalesce_zero(
        F.sum(F.when(F.col("seconds").isNotNull(), F.col("count")))
    )
    return (
        add_cumulative_counts(histogram, group_col, "seconds", "count")
        .groupBy(group_col)
        .agg(
            F.sum("count").alias("started"),
            finished_count.alias("finished"),
            ratio(
                F.sum(seconds_to_hours(F.col("seconds")) * F.col("count")),
                finished_count,
            ).alias("avg_hours"),
            seconds_to_hours(quantile("seconds", Fraction(1, 2))).alias("median_hours"),
            seconds_to_hours(quantile("seconds", Fraction(9, 10))).alias("p90_hours"),
        )
    )
