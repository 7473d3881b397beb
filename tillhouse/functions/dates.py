"""Date and timestamp_ntz helpers. All are independent of the session time zone."""

from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillhouse.domain import CALENDAR_END, CALENDAR_START


def timestamp_literal(moment: datetime) -> Column:
    return F.lit(moment.isoformat(sep=" ")).cast("timestamp_ntz")


def date_literal(value: date) -> Column:
    return F.lit(value.isoformat()).cast("date")


def in_calendar(moment: Column | str) -> Column:
    return F.to_date(moment).between(
        date_literal(CALENDAR_START), date_literal(CALENDAR_END)
    )


def date_key(moment: Column | str) -> Column:
    """Convert a date or timestamp to a yyyymmdd integer key."""
    date_col = F.to_date(moment)
    return F.year(date_col) * 10000 + F.month(date_col) * 100 + F.dayofmonth(date_col)


def date_from_key(key: Column) -> Column:
    """Convert a yyyymmdd key to a date. Return null for a null key or the placeholder 0."""
    return F.when(
        key != 0,
        F.make_date(
            F.floor(key / 10000), F.pmod(F.floor(key / 100), 100), F.pmod(key, 100)
        ),
    )


def epoch_hour(moment: Column | str) -> Column:
    """Return the number of hours since the Unix epoch, rounded down."""
    return F.unix_date(F.to_date(moment)).cast("bigint") * 24 + F.hour(moment)


def clock_hours_between(start: Column | str, end: Column | str) -> Column:
    """Count the hour boundaries crossed between two timestamps, e.g. 1 from 10:59 to 11:01."""
    return epoch_hour(end) - epoch_hour(start)


def elapsed_seconds(start: Column, end: Column) -> Column:
    """Return the exact seconds between two timestamps, negative if `end` precedes `start`."""
    return (end - start).cast("decimal(18,6)")


def epoch_micros(moment: str) -> Column:
    """Convert a date or timestamp to microseconds since the Unix epoch, preserving sort order."""
    seconds = elapsed_seconds(
        timestamp_literal(datetime(1970, 1, 1)), F.col(moment).cast("timestamp_ntz")
    )
    return (seconds * 1_000_000).cast("bigint")


def seconds_to_hours(seconds: Column) -> Column:
    return seconds.cast("double") / 3600
