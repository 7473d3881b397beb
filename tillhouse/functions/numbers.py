"""Monetary amounts and ratios. Amounts always use decimal types, and division by zero returns null."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

AMOUNT_TYPE = "decimal(18,2)"
TOTAL_TYPE = "decimal(28,2)"

# Maximum difference (inclusive) at which two amounts are considered equal.
AMOUNT_TOLERANCE = Decimal("0.10")


def coalesce_zero(value: Column | str) -> Column:
    return F.coalesce(value, F.lit(0))


def fill_nulls_with_zero(*col_names: str) -> list[Column]:
    """Return the given columns with nulls replaced by 0, e.g. after an outer join."""
    return [coalesce_zero(col_name).alias(col_name) for col_name in col_names]


def total(amount: Column | str) -> Column:
    """Sum the non-null amounts in a group, returning 0 if there are none."""
    return coalesce_zero(F.sum(amount)).cast(TOTAL_TYPE)


def ratio(numerator: Column, denominator: Column) -> Column:
    """Return the unrounded quotient as a double."""
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))


def rounded_amount(amount: Column, count: Column) -> Column:
    """Divide `amount` by `count`, rounding to cents."""
    return (_scaled_quotient(amount, count, 100).cast("decimal(20,0)") / 100).cast(
        AMOUNT_TYPE
    )


def rounded_rate(part: Column, whole: Column) -> Column:
    """Return the ratio of two counts, rounded to four decimal places."""
    return _scaled_quotient(part, whole, 10_000) / 10_000


def _scaled_quotient(numerator: Column, denominator: Column, scale: int) -> Column:
    """Return numerator * scale / denominator as an integer, rounding half away from zero.

    Integer division keeps the result exact and avoids double rounding of a decimal or floating-point quotient.
    """
    dividend = numerator.cast(TOTAL_TYPE)
    divisor = F.nullif(denominator, F.lit(0)).cast("decimal(20,0)")
    rounding_offset = F.when(dividend < 0, -F.abs(divisor)).otherwise(F.abs(divisor))
    return F.call_function("div", dividend * (2 * scale) + rounding_offset, divisor * 2)
