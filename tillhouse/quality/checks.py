"""Data quality check types. Each check returns its failing rows, so an empty result means it passed.

Checks are plain value objects with SQL conditions, so they can be declared before a SparkSession exists. Null
values fail only `NotNull`.
"""

from abc import ABC, abstractmethod
from collections.abc import Callable, Sequence
from dataclasses import KW_ONLY, dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.domain import Tables
from tillhouse.quality.intervals import find_date_gaps, find_invalid_ranges

PASS, WARN, ERROR = "pass", "warn", "error"

Literal = str | int | float | date


@dataclass(frozen=True)
class Check(ABC):
    """Base class for a check on `column` of the table `model`.

    `where` filters the rows to check, `limit` caps the reported failures, and `store_failures` allows a suite to
    persist the failing rows. Failures with severity 'warn' are reported but non-blocking.
    """

    model: str
    column: str
    _: KW_ONLY
    severity: str = ERROR
    where: str = "true"
    limit: int | None = None
    store_failures: bool = True

    # SQL expression for the number of failures each failing row represents.
    weight = "1"

    @property
    @abstractmethod
    def name(self) -> str:
        """Name of this check type in the suite summary."""

    def failing_rows(self, tables: Tables) -> DataFrame:
        failing_df = self._find(tables[self.model].filter(self.where), tables)
        return failing_df if self.limit is None else failing_df.limit(self.limit)

    @abstractmethod
    def _find(self, df: DataFrame, tables: Tables) -> DataFrame: ...


class RowCheck(Check):
    """A check that evaluates each row independently and returns the failing rows unchanged."""

    @property
    @abstractmethod
    def violation(self) -> str:
        """SQL condition that is true for a failing row."""

    def _find(self, df: DataFrame, tables: Tables) -> DataFrame:
        return df.filter(self.violation)


class NotNull(RowCheck):
    name = "not_null"

    @property
    def violation(self) -> str:
        return f"{self.column} IS NULL"


class NotEmpty(RowCheck):
    name = "not_empty"

    @property
    def violation(self) -> str:
        return f"{self.column} = ''"


@dataclass(frozen=True)
class InRange(RowCheck):
    """Values must be between `low` and `high`, inclusive. Either bound may be omitted."""

    low: Literal | None = None
    high: Literal | None = None
    name = "range"

    @property
    def violation(self) -> str:
        return f"{self.column} < {_to_sql_literal(self.low)} OR {self.column} > {_to_sql_literal(self.high)}"


@dataclass(frozen=True)
class ExpressionIsTrue(RowCheck):
    """Each row must satisfy an arbitrary SQL condition on its columns."""

    condition: str
    name = "expression"

    @property
    def violation(self) -> str:
        return f"NOT ({self.condition})"


class ValueCheck(Check):
    """A check that groups `suspect` rows by value and returns the values whose `n_records` exceeds `tolerated`."""

    tolerated = 0

    @property
    def columns(self) -> list[str]:
        return [name.strip() for name in self.column.split(",")]

    @property
    @abstractmethod
    def suspect(self) -> str:
        """SQL condition that selects the rows whose values are counted."""

    def _find(self, df: DataFrame, tables: Tables) -> DataFrame:
        counts_df = (
            df.filter(self.suspect)
            .groupBy(*self.columns)
            .agg(F.count("*").alias("n_records"))
        )
        return counts_df.filter(F.col("n_records") > self.tolerated)


@dataclass(frozen=True)
class AcceptedValues(ValueCheck):
    values: Sequence[Literal]
    name = "accepted_values"

    @property
    def suspect(self) -> str:
        return f"{self.column} NOT IN ({', '.join(map(_to_sql_literal, self.values))})"


class Unique(ValueCheck):
    name, tolerated = "unique", 1

    @property
    def suspect(self) -> str:
        return f"{self.column} IS NOT NULL"


class UniqueCombination(ValueCheck):
    """The comma-separated columns in `column` must be unique together. Null is treated as a regular value."""

    name, tolerated, suspect = "unique_combination", 1, "true"


@dataclass(frozen=True)
class Relationship(Check):
    """Referential integrity: each value must exist in `field` of the table `to`. `field` defaults to `column`.

    Returns the orphaned values with `n_records`. Every row with an orphaned value counts as a failure.
    """

    to: str
    field: str | None = None
    name, weight = "relationships", "n_records"

    def _find(self, df: DataFrame, tables: Tables) -> DataFrame:
        parent_keys_df = (
            tables[self.to].select(self.field or self.column).toDF(self.column)
        )
        return find_missing_references(df.select(self.column), parent_keys_df)


@dataclass(frozen=True)
class RowCount(Check):
    """The row count must be between `low` and `high`. On failure, returns a single row with the actual count."""

    column: str = "*"
    low: int = 1
    high: int | None = None
    name = "row_count"

    def _find(self, df: DataFrame, tables: Tables) -> DataFrame:
        count_df = df.agg(F.count("*").alias("row_count"))
        return count_df.filter(
            InRange(self.model, "row_count", self.low, self.high).violation
        )


@dataclass(frozen=True)
class ExclusiveRanges(Check):
    """Ranges must not overlap within each value of `column`, or across the whole table if `column` is '*'."""

    start: str = "valid_from"
    end: str = "valid_to"
    gaps: str = "allowed"
    name = "exclusive_ranges"

    def _find(self, df: DataFrame, tables: Tables) -> DataFrame:
        key = [] if self.column == "*" else [self.column]
        return find_invalid_ranges(df, key, self.start, self.end, self.gaps)


class NoDateGaps(Check):
    """No date may be missing between the earliest and the latest."""

    name = "no_date_gaps"

    def _find(self, df: DataFrame, tables: Tables) -> DataFrame:
        return find_date_gaps(
            df.select(
                F.lit(self.model).alias("series"), F.to_date(self.column).alias("date")
            )
        )


@dataclass(frozen=True)
class Assertion(Check):
    """A custom query check: `find` takes the model's DataFrame and all tables, and returns the failing rows."""

    title: str
    find: Callable[[DataFrame, Tables], DataFrame]

    @property
    def name(self) -> str:
        return self.title

    def _find(self, df: DataFrame, tables: Tables) -> DataFrame:
        return self.find(df, tables)


def find_missing_references(
    child_df: DataFrame, parent_keys_df: DataFrame
) -> DataFrame:
    """Return the distinct rows of `child_df` with no match in `parent_keys_df`, with their `n_records`.

    The columns of `parent_keys_df` are the join key, and rows with a null in any of them are ignored. Rows are
    aggregated before the join, so a hot key is looked up only once.
    """
    counts_df = (
        child_df.dropna(subset=parent_keys_df.columns)
        .groupBy(*child_df.columns)
        .agg(F.count("*").alias("n_records"))
    )
    return counts_df.join(
        parent_keys_df.distinct(), parent_keys_df.columns, "left_anti"
    ).select(*counts_df.columns)


def _to_sql_literal(value: Literal | None) -> str:
    if value is None:
        return "NULL"
    if isinstance(value, str):
        return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"
    return f"DATE '{value.isoformat()}'" if isinstance(value, date) else repr(value)
