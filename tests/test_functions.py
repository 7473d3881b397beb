import hashlib
import math
from datetime import date, datetime
from decimal import Decimal
from fractions import Fraction
from itertools import product

from pyspark.sql import functions as F

from tests.support import row_multiset, create_df
from tillhouse.functions.dates import (
    clock_hours_between,
    date_from_key,
    date_key,
    elapsed_seconds,
)
from tillhouse.functions.keys import surrogate_key
from tillhouse.functions.numbers import ratio, rounded_amount, rounded_rate
from tillhouse.functions.text import display_name, loyalty_tier


def round_half_away_from_zero(value: Fraction) -> int:
    rounded = math.floor(abs(value) + Fraction(1, 2))
    return -rounded if value < 0 else rounded


def test_surrogate_key_hashes_source_and_ids_and_propagates_nulls(spark):
    ids_df = create_df(spark, "a bigint, b bigint", [(1, 23), (12, 3), (1, None)])
    hashes = [(hashlib.md5(text).hexdigest(),) for text in (b"shop|1|23", b"shop|12|3")]
    assert row_multiset(ids_df.select(surrogate_key("shop", "a", "b"))) == row_multiset(
        [*hashes, (None,)]
    )


def test_amounts_round_exactly_with_ties_away_from_zero(spark):
    amounts = [
        Decimal(text)
        for text in ("0.01", "-0.01", "0.05", "2.01", "-1.15", "0", "9999999999999.99")
    ]
    cases = list(product(amounts, (1, 2, -2, 3, 10, 2_000_000_000_000_001)))
    result_df = create_df(spark, "a decimal(28,2), n bigint", cases).withColumn(
        "q", rounded_amount(F.col("a"), F.col("n"))
    )
    assert row_multiset(result_df) == row_multiset(
        (a, n, Decimal(round_half_away_from_zero(Fraction(a) * 100 / n)) / 100)
        for a, n in cases
    )


def test_rates_round_exactly_to_four_decimals(spark):
    cases = list(product(range(40), (3, 32, 160, 800, 20_000)))
    result_df = create_df(spark, "a bigint, n bigint", cases).withColumn(
        "q", rounded_rate(F.col("a"), F.col("n"))
    )
    assert row_multiset(result_df) == row_multiset(
        (a, n, round_half_away_from_zero(Fraction(a * 10_000, n)) / 10_000)
        for a, n in cases
    )


def test_division_by_zero_returns_null(spark):
    quotients = [
        divide(F.lit(1), F.col("id"))
        for divide in (ratio, rounded_amount, rounded_rate)
    ]
    assert spark.range(1).select(*quotients).first() == (None, None, None)


def test_display_name_trims_only_ascii_spaces(spark):
    expected = {
        " a b ": "a b",
        "\ta\t": "\ta\t",
        "\u00a0a": "\u00a0a",
        " ": "",
        None: "Unknown",
    }
    df = create_df(spark, "text string", zip(expected))
    assert dict(df.select("text", display_name("text")).collect()) == expected


def test_known_loyalty_tier_variants_are_normalized_and_others_preserved(spark):
    expected = {
        "bronz": "Bronze",
        "SILVR": "Silver",
        "gOl": "Gold",
        "Plat": "Platinum",
        None: "Unknown",
    }
    expected |= {text: text for text in (" gold", "SİLVER", "Diamond", "")}
    df = create_df(spark, "text string", zip(expected))
    assert dict(df.select("text", loyalty_tier("text")).collect()) == expected


def test_date_keys_round_trip(spark):
    expected = {
        date(1969, 12, 31): 19691231,
        date(2024, 2, 29): 20240229,
        date(9999, 12, 31): 99991231,
        None: None,
    }
    dates_df = create_df(spark, "day date", zip(expected))
    assert (
        dict(dates_df.select(date_from_key(date_key("day")), date_key("day")).collect())
        == expected
    )
    assert spark.range(1).select(date_from_key(F.col("id"))).first() == (None,)


def test_clock_hours_count_hour_boundaries_and_ignore_dst(spark):
    cases = [
        (datetime(2025, 1, 1, 10, 59), datetime(2025, 1, 1, 11, 1), 1, 120),
        (datetime(2025, 1, 1, 10, 0), datetime(2025, 1, 1, 10, 59), 0, 3540),
        (datetime(1970, 1, 1, 0, 10), datetime(1969, 12, 31, 23, 50), -1, -1200),
        (datetime(2025, 3, 9, 1, 30), datetime(2025, 3, 9, 3, 30), 2, 7200),
    ]
    intervals_df = create_df(
        spark, "a timestamp_ntz, b timestamp_ntz", [case[:2] for case in cases]
    )
    result_df = intervals_df.select(
        "*", clock_hours_between("a", "b"), elapsed_seconds(F.col("a"), F.col("b"))
    )
    assert row_multiset(result_df) == row_multiset(cases)
