from datetime import datetime, timedelta

import pytest

from tests.support import create_df
from tillhouse.reports.service import refund_times

EVENTS_SCHEMA = "natural_payment_id bigint, payment_method string, payment_status string, valid_from timestamp_ntz"
# Each case lists the versions of one payment as (status, minute offset) pairs.
CASES = {
    "refunded_before": [("REFUNDED", 0), ("SUCCESS", 2880)],
    "refunded_before_and_after": [("REFUNDED", 0), ("SUCCESS", 60), ("REFUNDED", 180)],
    "repeated_status": [
        ("SUCCESS", 0),
        ("SUCCESS", 60),
        ("REFUNDED", 90),
        ("SUCCESS", 100),
        ("REFUNDED", 600),
    ],
    "across_the_hour": [("SUCCESS", 57), ("REFUNDED", 63)],
    "never_started": [("FAILED", 0), ("REFUNDED", 60)],
}


def collect_refund_times(spark, payments: list[tuple[str, list]]) -> dict[str, tuple]:
    rows = [
        (
            payment_id,
            method,
            status,
            datetime(2025, 1, 1) + timedelta(minutes=minute_offset),
        )
        for payment_id, (method, versions) in enumerate(payments)
        for status, minute_offset in versions
    ]
    return {
        row[0]: row[1:]
        for row in refund_times(
            {"fact_payment_history": create_df(spark, EVENTS_SCHEMA, rows)}
        ).collect()
    }


def test_refund_time_is_measured_from_first_success_to_next_refund(spark, either_size):
    assert collect_refund_times(spark, list(CASES.items())) == {
        "refunded_before": (1, 0, None, None, None),
        "refunded_before_and_after": (1, 1, 2.0, 2.0, 2.0),
        "repeated_status": (1, 1, 1.5, 1.5, 1.5),
        "across_the_hour": (1, 1, 0.1, 0.1, 0.1),
    }


def test_unrefunded_payments_are_excluded_from_mean_and_quantiles(spark):
    actual = collect_refund_times(
        spark, [("PAYPAL", versions) for versions in CASES.values()]
    )
    assert actual == {"PAYPAL": (4, 3, pytest.approx(1.2), 1.5, 2.0)}
