import random
from datetime import date, datetime, timedelta

import pytest

from tests.support import row_multiset, expected_rows, create_df
from tillhouse.domain import PRESENT
from tillhouse.quality import declared
from tillhouse.quality.checks import (
    WARN,
    AcceptedValues,
    Assertion,
    ExclusiveRanges,
    ExpressionIsTrue,
    InRange,
    NoDateGaps,
    NotEmpty,
    NotNull,
    Relationship,
    RowCount,
    Unique,
    UniqueCombination,
)
from tillhouse.quality.intervals import find_invalid_ranges
from tillhouse.quality.queries import dq_full_suite_run
from tillhouse.quality.suite import find_failing_values, run_checks, store_failing_rows
from tillhouse.storage.table import Table
from tillhouse.warehouse.catalog import BRONZE_MODELS, GOLD_MODELS, SILVER_MODELS, names

PETS = [
    (1, "cat", 3, date(2025, 1, 1)),
    (1, "cat", -1, date(2025, 1, 2)),
    (2, "it's a \\", 0, date(2025, 1, 2)),
    (9, "", 11, date(2025, 1, 5)),
    (9, " ", 10, None),
    (None, None, None, None),
    (None, None, None, None),
]

# Maps each check to its expected failure count on the test data.
EXPECTED_FAILURES = {
    NotNull("pets", "id"): 2,
    NotNull("pets", "born", where="age > 0"): 1,
    NotNull("pets", "kind", limit=1): 1,
    NotEmpty("pets", "kind"): 1,
    InRange("pets", "age", 0, 10): 2,
    InRange("pets", "id", low=1): 0,
    InRange("pets", "born", high=date(2025, 1, 2)): 1,
    ExpressionIsTrue("pets", "age", "age > id"): 2,
    AcceptedValues("pets", "kind", ("it's a \\", " ")): 2,
    AcceptedValues("pets", "id", (1, 2, 9)): 0,
    Unique("pets", "id"): 2,
    UniqueCombination("pets", "id, kind"): 2,
    Relationship("pets", "id", to="owners", field="pet_id"): 2,
    RowCount("pets", low=7, high=7): 0,
    RowCount("owners", high=2): 1,
    RowCount("nobody"): 1,
    NotNull("nobody", "id"): 0,
    NoDateGaps("pets", "born"): 1,
    Assertion("pets", "age", "is_young", lambda df, tables: df.filter("age > 5")): 2,
}


@pytest.fixture(scope="module")
def tables(spark):
    return {
        "pets": create_df(spark, "id int, kind string, age int, born date", PETS),
        "owners": create_df(spark, "pet_id int", [(1,), (1,), (2,), (None,)]),
        "nobody": create_df(spark, "id int", []),
    }


@pytest.mark.parametrize(
    "check",
    EXPECTED_FAILURES,
    ids=lambda check: f"{check.name}-{check.model}-{check.column}",
)
def test_individual_check_finds_failing_rows(tables, check):
    weights = check.failing_rows(tables).selectExpr(check.weight).collect()
    assert sum(weight for (weight,) in weights) == EXPECTED_FAILURES[check]


def test_suite_reports_all_checks_despite_failures(tables):
    result = run_checks(tables, list(EXPECTED_FAILURES))
    expected = [
        (c.model, c.column, c.name, "error", n, "error" if n else "pass")
        for c, n in EXPECTED_FAILURES.items()
    ]
    assert row_multiset(result.summary) == row_multiset(expected)
    assert result.failed == [
        check for check, failures in EXPECTED_FAILURES.items() if failures
    ]
    assert not result.passed


def test_warning_is_reported_without_failing_suite(tables):
    result = run_checks(tables, [Unique("pets", "id", severity=WARN), RowCount("pets")])
    assert row_multiset(result.summary.select("status")) == row_multiset(
        [("warn",), ("pass",)]
    )
    assert result.passed


def test_find_failing_values_returns_values_with_counts(tables):
    failures_df = find_failing_values(
        tables,
        [Unique("pets", "id"), AcceptedValues("pets", "kind", ("", " ", "it's a \\"))],
    )
    assert row_multiset(failures_df.select("value", "n_records")) == row_multiset(
        [("1", 2), ("9", 2), ("cat", 2)]
    )


def test_failing_rows_are_stored_unless_store_failures_is_disabled(
    spark, tables, tmp_path
):
    checks = [
        InRange("pets", "age", low=0),
        NotNull("pets", "id", store_failures=False),
    ]
    store_failing_rows(tables, run_checks(tables, checks), str(tmp_path))
    (path,) = (tmp_path / "pets").iterdir()
    assert row_multiset(Table(spark, str(path)).read()) == row_multiset([PETS[1]])


def test_stored_failures_are_dropped_once_the_check_passes(spark, tables, tmp_path):
    corrected_tables = {"pets": tables["pets"].filter("age >= 0")}
    for input_tables, has_failures in ((tables, True), (corrected_tables, False)):
        store_failing_rows(
            input_tables,
            run_checks(input_tables, [InRange("pets", "age", low=0)]),
            str(tmp_path),
        )
        assert Table(spark, f"{tmp_path}/pets/range_age").exists == has_failures


@pytest.mark.parametrize("column", ["id", "*"])
@pytest.mark.parametrize("gaps", ["allowed", "not_allowed", "required"])
def test_exclusive_ranges_matches_reference_implementation(
    spark, either_size, column, gaps
):
    rng = random.Random(0)
    step = timedelta(minutes=20)
    rows = []
    for _ in range(120):
        start = datetime(2025, 1, 1) + rng.randint(0, 150) * step
        rows.append(
            (
                rng.choice((0, rng.randint(1, 9))),
                start,
                start + rng.randint(-1, 3) * step,
            )
        )
    ranges = sorted(row if column == "id" else row[1:] for row in rows)
    expected = []
    for row, next_row in zip(ranges, [*ranges[1:], None], strict=True):
        *_, start, end = row
        next_start = next_row[-2] if next_row and next_row[:-2] == row[:-2] else None
        gap = (next_start - end) // step if next_start else None
        is_valid_gap = (
            gap is None
            or {"allowed": gap >= 0, "not_allowed": gap == 0, "required": gap > 0}[gaps]
        )
        if start >= end or not is_valid_gap:
            expected.append((*row, next_start))
    stays_df = create_df(
        spark,
        "id int, valid_from timestamp_ntz, valid_to timestamp_ntz",
        [*rows, (0, None, None)],
    )
    assert row_multiset(
        ExclusiveRanges("stays", column, gaps=gaps).failing_rows({"stays": stays_df})
    ) == row_multiset(expected)


def test_rejects_unknown_gaps_option(tables):
    with pytest.raises(ValueError, match="gaps must be"):
        find_invalid_ranges(tables["pets"], ["kind"], "id", "age", gaps="sometimes")


def test_declared_checks_cover_all_tables_without_duplicates():
    checks = declared.all_checks(PRESENT.date())
    assert {check.model for check in checks} == set(
        names([*BRONZE_MODELS, *SILVER_MODELS, *GOLD_MODELS])
    )
    assert len({(check.model, check.column, check.name) for check in checks}) == len(
        checks
    )


def test_full_suite_matches_individual_sql_checks(spark, odd_folder):
    summary = dq_full_suite_run(spark, odd_folder).collect()
    failures = {
        (row.model, row.column_name, row.check_name): row.failures for row in summary
    }

    def run_sql(query_name: str) -> list[tuple]:
        return expected_rows(query_name, odd_folder)

    expected = {
        row[:3]: row[-2]
        for row in run_sql("dq_gold_suite") + run_sql("dq_order_facts_suite")
    }
    expected |= {
        (f"bronze_grocery_{row[0]}", *row[1:3]): row[-2]
        for row in run_sql("dq_grocery_suite")
    }
    expected |= {
        (*declared.get_bronze_column(*row[:2]), "not_null"): row[-2]
        for row in run_sql("dq_not_null")
    }
    expected["fact_orders", "total_amount", "matches_lines"] = len(
        run_sql("dq_order_totals")
    )
    expected["fact_returns", "order_sk", "order_delivered"] = len(
        run_sql("dq_returns_delivered")
    )
    assert {check: failures[check] for check in expected} == expected

    # Checks on warehouse-generated data must pass regardless of source data quality.
    invariant_checks = [
        row
        for row in summary
        if row.model == "dim_date" or row.column_name in ("scd_id", "event_sk")
    ]
    invariant_checks += [row for row in summary if row.check_name == "exclusive_ranges"]
    assert {row.status for row in invariant_checks} == {"pass"}
    assert {row.layer for row in summary} == {"bronze", "silver", "gold"}
