"""Test helpers for building small DataFrames and comparing results."""

import inspect
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from pathlib import Path
from types import ModuleType

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillhouse.sql_files import SqlFiles

SQL = SqlFiles()

# Disable automatic broadcast joins and treat keys with a few dozen rows as hot keys.
LARGE_DATA_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.tillhouse.skew.minBytes": "0",
    "spark.tillhouse.skew.hotRows": "20",
}

# Lower the part size so that a table with a few thousand rows is split into many parts.
SMALL_PARTS_CONF = {"spark.tillhouse.storage.partBytes": "16000"}


@contextmanager
def settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    original_conf = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_conf.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def create_df(
    spark: SparkSession, schema: str | StructType, rows: Iterable[Sequence]
) -> DataFrame:
    struct = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, schema=to_arrow_schema(struct)), struct
    )


def row_multiset(rows: DataFrame | Iterable[Sequence]) -> Counter:
    """Return the rows as a multiset, ignoring order but preserving duplicate counts."""
    return Counter(map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows))


def get_query_plan(df: DataFrame) -> str:
    return df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )


def discover_queries(
    *modules: ModuleType,
) -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the modules' public functions that require only a SparkSession and a path, keyed by name."""

    def is_query(function: Callable) -> bool:
        required_types = [
            param.annotation
            for param in inspect.signature(function).parameters.values()
            if param.default is param.empty
        ]
        return required_types == [
            SparkSession,
            str,
        ] and not function.__name__.startswith("_")

    functions = (
        member
        for module in modules
        for member in vars(module).values()
        if inspect.isfunction(member)
    )
    module_names = {module.__name__ for module in modules}
    return {
        function.__name__: function
        for function in functions
        if function.__module__ in module_names and is_query(function)
    }


def create_source_views(folder: str) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect()
    for path in Path(folder).glob("*.parquet"):
        connection.read_parquet(str(path)).create_view(path.stem)
    return connection


def expected_rows(query_name: str, folder: str) -> list[tuple]:
    return create_source_views(folder).sql(SQL.statement(query_name)).fetchall()


def assert_matches_sql(result_df: DataFrame, statement: str, folder: str) -> None:
    """Assert that column names, types and rows match the DuckDB result, allowing for floating-point rounding."""
    connection = create_source_views(folder)
    actual = connection.from_arrow(result_df.toArrow())
    expected = connection.sql(statement)
    assert _describe_columns(actual) == _describe_columns(expected)
    actual_sorted, expected_sorted = (
        relation.order("ALL").fetchall() for relation in (actual, expected)
    )
    assert len(actual_sorted) == len(expected_sorted)
    for actual_row, expected_row in zip(actual_sorted, expected_sorted, strict=True):
        if actual_row != expected_row:
            assert actual_row == tuple(
                pytest.approx(value, rel=1e-9) if isinstance(value, float) else value
                for value in expected_row
            )


def _describe_columns(relation: duckdb.DuckDBPyRelation) -> list[str]:
    return [
        f"{name} {data_type}"
        for name, data_type in zip(relation.columns, relation.types, strict=True)
    ]
