"""Column expressions and join helpers shared by the document operators."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

WORD = r"[^\x20\x09-\x0D]+"
WHITE_SPACE = r"[\x20\x09-\x0D]+"


def read_table(spark: SparkSession, base_path: str, table_name: str) -> DataFrame:
    return spark.read.parquet(f"{base_path}/{table_name}.parquet")


def text_or_empty() -> Column:
    return F.coalesce("text", F.lit(""))


def row_key(*extra_cols: str) -> Column:
    """Build a composite key from `doc_id` and a hash of `text` and `extra_cols`.

    The key distinguishes documents with null or duplicate ids. The struct itself is never null, and its null fields
    compare equal in a join.
    """
    doc_id = F.col("doc_id").cast("long")
    content_hash = F.xxhash64("text", *extra_cols)
    return F.struct(doc_id.alias("doc_id"), content_hash.alias("content")).alias("key")


def id_sort_key(key: str = "key", *tiebreakers: str) -> Column:
    """Return a struct that sorts row keys by id, with nulls last."""
    return F.struct(F.col(f"{key}.doc_id").isNull().alias("unnamed"), key, *tiebreakers)


def to_keyed_rows(docs: DataFrame, *extra_cols: str) -> DataFrame:
    """Return each document's `key`, with its columns nested in a `row` struct to avoid name collisions."""
    return docs.select(row_key(*extra_cols), F.struct("*").alias("row"))


def hint_shuffle_hash(df: DataFrame) -> DataFrame:
    """Mark a narrow DataFrame as the build side of a shuffle hash join with the texts.

    It grows with the corpus, so it should never be broadcast. A per-partition hash join also avoids sorting the texts.
    """
    return df.hint("shuffle_hash")
