"""Control totals that let the sender and receiver of a file verify that it was loaded completely."""

import logging
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.numbers import coalesce_zero
from tillhouse.operators.sets import labelled_union
from tillhouse.sources import Sources
from tillhouse.sources.schemas import GROCERY_SCHEMAS
from tillhouse.warehouse import Warehouse

log = logging.getLogger(__name__)


def profile(df: DataFrame) -> DataFrame:
    """Return a single row with the counts of rows, distinct rows, null values and characters in string columns."""
    null_count = sum(F.col(name).isNull().cast("int") for name in df.columns)
    char_count = sum(
        (
            coalesce_zero(F.length(name))
            for name, dtype in df.dtypes
            if dtype == "string"
        ),
        F.lit(0),
    )
    occurrences = F.col("_copies")
    distinct_df = df.groupBy(*df.columns).agg(F.count("*").alias("_copies"))
    return distinct_df.agg(
        coalesce_zero(F.sum(occurrences)).alias("row_count"),
        F.count("*").alias("distinct_rows"),
        coalesce_zero(F.sum(occurrences * null_count)).alias("null_values"),
        coalesce_zero(F.sum(occurrences * char_count)).alias("text_chars"),
    )


def load_and_profile_grocery(
    warehouse: Warehouse, sources: Sources, run_time: datetime
) -> DataFrame:
    """Rebuild the six grocery bronze tables, warn about empty ones, and profile each file's stored columns."""
    tables = {name: f"bronze_grocery_{name}" for name in GROCERY_SCHEMAS}
    for table, rows_written in warehouse.run(
        sources, run_time, tables.values(), rebuild=True
    ).items():
        if not rows_written:
            log.warning("%s is empty", table)
    stored_dfs = {
        name: warehouse[table].select(*GROCERY_SCHEMAS[name].names)
        for name, table in tables.items()
    }
    return labelled_union(
        "file_name", {name: profile(df) for name, df in stored_dfs.items()}
    )
