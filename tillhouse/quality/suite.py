"""Run a suite of data quality checks as a batch.

All row and value checks on a table share one scan, and those on all tables share one shuffle, so a suite of
hundreds of checks costs little more than reading the columns it references. Uniqueness checks on large tables, where
nearly every row is its own group, use a second scan and shuffle with a partition count sized to the data.
"""

import logging
import re
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.concurrency import run_concurrently
from tillhouse.domain import Tables
from tillhouse.operators.joins import skew_aware_join
from tillhouse.operators.sets import create_literal_df, union_all
from tillhouse.operators.skew import (
    copartition_by_key,
    build_hot_key_condition,
    is_small,
)
from tillhouse.quality.checks import ERROR, PASS, Check, RowCheck, ValueCheck
from tillhouse.storage.table import Table

log = logging.getLogger(__name__)

SUMMARY_SCHEMA = "model string, column_name string, check_name string, severity string, failures bigint, status string"


@dataclass(frozen=True)
class SuiteResult:
    """A suite run: its `summary` (one row per check), all `checks`, and those that `failed` at either severity."""

    summary: DataFrame
    checks: Sequence[Check]
    failed: Sequence[Check]

    @property
    def passed(self) -> bool:
        """True if no check failed with error severity. Warnings are ignored."""
        return all(check.severity != ERROR for check in self.failed)


def run_checks(tables: Tables, checks: Sequence[Check]) -> SuiteResult:
    """Run all checks without stopping on failures. The caller decides how to handle errors."""
    if not checks:
        raise ValueError("There are no checks to run.")
    counts_df = _count_failures(tables, checks)
    # Safe to collect: there is at most one row per check.
    counts = dict(counts_df.collect())
    summary_rows = []
    failed_checks = []
    for index, check in enumerate(checks):
        failure_count = (
            counts.get(index, 0)
            if check.limit is None
            else min(counts.get(index, 0), check.limit)
        )
        status = check.severity if failure_count else PASS
        summary_rows.append(
            (
                check.model,
                check.column,
                check.name,
                check.severity,
                failure_count,
                status,
            )
        )
        if failure_count:
            failed_checks.append(check)
    error_count = sum(check.severity == ERROR for check in failed_checks)
    level = logging.WARNING if error_count else logging.INFO
    log.log(
        level,
        "Of %d checks, %d ended in error and %d in a warning",
        len(checks),
        error_count,
        len(failed_checks) - error_count,
    )
    return SuiteResult(
        create_literal_df(counts_df.sparkSession, summary_rows, SUMMARY_SCHEMA),
        checks,
        failed_checks,
    )


def find_failing_values(tables: Tables, checks: Sequence[ValueCheck]) -> DataFrame:
    """Return one row per check and failing value: model, column_name, value (as a string), n_records and severity."""
    violations_df = _count_violations(tables, dict(enumerate(checks)))
    metadata_df = create_literal_df(
        violations_df.sparkSession,
        [
            (index, check.model, check.column, check.severity)
            for index, check in enumerate(checks)
        ],
        "number int, model string, column_name string, severity string",
    )
    return skew_aware_join(violations_df, metadata_df, "number").select(
        "model", "column_name", "value", "n_records", "severity"
    )


def store_failing_rows(tables: Tables, result: SuiteResult, folder: str) -> None:
    """Write the failing rows of each check with `store_failures` to the table `<folder>/<model>/<check>_<column>`.

    The table of a check that now passes is dropped, so stale failures are not mistaken for current ones.
    """
    spark = result.summary.sparkSession

    def update_failure_table(check: Check) -> None:
        name = "_".join(re.findall(r"\w+", f"{check.name} {check.column}"))
        table = Table(spark, f"{folder}/{check.model}/{name}")
        if check in result.failed:
            table.replace(check.failing_rows(tables))
        else:
            table.drop()

    run_concurrently(
        spark,
        update_failure_table,
        [check for check in result.checks if check.store_failures],
    )


def _count_failures(tables: Tables, checks: Sequence[Check]) -> DataFrame:
    """Return the list index (`number`) and failure count (`failures`) of each failing check."""
    batched_checks = {
        index: check
        for index, check in enumerate(checks)
        if isinstance(check, RowCheck | ValueCheck)
    }
    failure_dfs = [
        check.failing_rows(tables).selectExpr(
            f"{index} AS number", f"bigint({check.weight}) AS failures"
        )
        for index, check in enumerate(checks)
        if index not in batched_checks
    ]
    if batched_checks:
        failure_dfs.append(
            _count_violations(tables, batched_checks).selectExpr(
                "number", "if(value IS NULL, n_records, 1) AS failures"
            )
        )
    return (
        union_all(failure_dfs)
        .groupBy("number")
        .agg(F.sum("failures").alias("failures"))
    )


def _count_violations(
    tables: Tables, checks: dict[int, RowCheck | ValueCheck]
) -> DataFrame:
    """Count failing rows per check: by value for value checks, and in one null-valued group for row checks."""
    high_cardinality_checks = {
        index: check
        for index, check in checks.items()
        if _has_many_groups(tables, check)
    }
    other_checks = {
        index: check
        for index, check in checks.items()
        if index not in high_cardinality_checks
    }
    candidate_dfs = (
        copartition_by_key(
            "value", _get_candidate_rows(tables, high_cardinality_checks)
        )
        if high_cardinality_checks
        else []
    )
    if other_checks:
        candidate_dfs.append(_get_candidate_rows(tables, other_checks))
    count_dfs = (
        df.groupBy("number", "value", "tolerated").agg(F.count("*").alias("n_records"))
        for df in candidate_dfs
    )
    return union_all(count_dfs).filter("n_records > tolerated")


def _has_many_groups(tables: Tables, check: RowCheck | ValueCheck) -> bool:
    """Return whether a check counts every value of a large table with no hot key needing map-side aggregation."""
    if isinstance(check, RowCheck) or not check.tolerated:
        return False
    df = tables[check.model].filter(check.where).filter(check.suspect)
    return not is_small(df) and build_hot_key_condition(df, check.columns) is None


def _get_candidate_rows(
    tables: Tables, checks: dict[int, RowCheck | ValueCheck]
) -> DataFrame:
    """Return one row per check and input row that matches the check's counting condition."""
    specs_by_model = defaultdict(list)
    for index, check in checks.items():
        specs_by_model[check.model].append((index, *_get_counting_spec(check)))
    candidate_dfs = []
    for model, specs in specs_by_model.items():
        stack_args = ", ".join(str(arg) for spec in specs for arg in spec)
        df = tables[model].filter(
            " OR ".join(condition for _, condition, _, _ in specs)
        )
        candidate_dfs.append(
            df.selectExpr(
                f"stack({len(specs)}, {stack_args}) AS (number, applies, value, tolerated)"
            )
        )
    return union_all(candidate_dfs).filter("applies").drop("applies")


def _get_counting_spec(check: RowCheck | ValueCheck) -> tuple[str, str, int]:
    """Return the check's SQL filter condition, string grouping expression and maximum allowed rows per group."""
    if isinstance(check, RowCheck):
        return f"({check.where}) AND ({check.violation})", "string(NULL)", 0
    value_expr = (
        f"string({check.column})"
        if len(check.columns) == 1
        else f"to_json(struct({check.column}))"
    )
    return (
        f"({check.where}) AND ({check.suspect})",
        f"coalesce({value_expr}, 'null')",
        check.tolerated,
    )
