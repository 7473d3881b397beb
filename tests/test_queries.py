"""Compare every built-in query that has an exact result against its reference SQL."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.support import (
    LARGE_DATA_CONF,
    SQL,
    assert_matches_sql,
    get_query_plan,
    discover_queries,
)
from tillhouse.quality import queries as quality
from tillhouse.reports import queries as reports
from tillhouse.warehouse import run_queries, table_queries

QUERIES = discover_queries(table_queries, run_queries, quality, reports)
EXACT_QUERIES = [name for name in QUERIES if name in SQL]
# These queries report on every table or day, so they return rows even when the sources are empty.
NON_EMPTY_QUERIES = [
    "warehouse_first_run",
    "dq_grocery_suite",
    "dq_source_row_counts",
    "dq_exclusive_ranges",
    "dq_not_null",
    "source_freshness",
    "watermark_missed_rows",
    "sales_overview",
]
CASES = [
    *((dataset, name) for dataset in ("sample", "odd") for name in EXACT_QUERIES),
    *(("empty", name) for name in NON_EMPTY_QUERIES),
]


@pytest.fixture(scope="module")
def comparisons(request, spark, sample_folder, odd_folder, empty_folder):
    """Run the selected cases concurrently, since single-threaded planning dominates the runtime of small queries.

    The edge-case ("odd") dataset uses the large-data config to exercise each query's skew-handling path.
    """
    folders = {"sample": sample_folder, "odd": odd_folder, "empty": empty_folder}
    large_data_spark = spark.newSession()
    for setting in LARGE_DATA_CONF.items():
        large_data_spark.conf.set(*setting)

    def check_query(dataset: str, name: str) -> None:
        result_df = QUERIES[name](
            large_data_spark if dataset == "odd" else spark, folders[dataset]
        )
        plan = get_query_plan(result_df)
        assert [
            operator
            for operator in ("CartesianProduct", "NestedLoop", "EvalPython")
            if operator in plan
        ] == []
        assert dataset != "odd" or "Broadcast" not in plan
        assert_matches_sql(result_df, SQL.statement(name), folders[dataset])

    selected_cases = [
        item.callspec.params["case"]
        for item in request.session.items
        if "comparisons" in item.fixturenames
    ]
    pool = ThreadPoolExecutor(5)
    yield {case: pool.submit(check_query, *case) for case in selected_cases}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("case", CASES, ids="-".join)
def test_query_matches_reference_sql(comparisons, case):
    comparisons[case].result()


@pytest.mark.parametrize(
    "spoil",
    [
        lambda df: df.union(df.limit(1)),
        lambda df: df.withColumn("capacity", df.capacity + 1),
        lambda df: df.withColumn("capacity", df.capacity.cast("bigint")),
    ],
    ids=["extra_row", "wrong_value", "wrong_type"],
)
def test_sql_comparison_detects_incorrect_results(spark, odd_folder, spoil):
    corrupted_df = spoil(table_queries.dim_warehouses(spark, odd_folder))
    with pytest.raises(AssertionError):
        assert_matches_sql(corrupted_df, SQL.statement("dim_warehouses"), odd_folder)
