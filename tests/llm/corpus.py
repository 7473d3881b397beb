"""Helpers for building small test corpora. All words and texts are synthetic."""

import random
import re
import string
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import create_df
from tillhouse.llm.documents import WORD

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
SYLLABLES = [consonant + vowel for consonant in "bdfgklmnprst" for vowel in "aeiouü"]
ASCII_LOWER_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "One TWO",
    "Ünï cödé 😀  İ\x85 a\x00b é",
    "x" * 70_000,
]
# Column names that the operators use internally.
CONFLICTING_COLUMNS = "key row size digest words lines group cell runs start count number pool shingles draw cut part".split()


def random_text(rng: random.Random, num_words: int) -> str:
    """Generate text from random words that rarely repeat."""
    return " ".join(
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def extract_words(text: str | None) -> list[str]:
    return re.findall(WORD, text or "")


def extract_lowercase_words(text: str | None) -> list[str]:
    return extract_words((text or "").translate(ASCII_LOWER_TABLE))


def documents(
    spark: SparkSession, rows: Iterable[Sequence], partitions: int = 3
) -> DataFrame:
    """Create a documents DataFrame from (doc_id, text) or (doc_id, text, lang, source) rows."""
    padded_rows = [(*row, "en", "web")[:4] for row in rows]
    return create_df(
        spark,
        DOCUMENTS_SCHEMA,
        [(*row, row[1] and len(row[1]) or 0) for row in padded_rows],
    ).repartition(partitions)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {
            name: F.lit(f"own {name}")
            for name in CONFLICTING_COLUMNS
            if name not in df.columns
        }
    )


def make_edge_case_rows(first_id: int = 1_000) -> list[tuple]:
    """Return rows covering null, empty, short and long texts, null ids, an id with two texts, and exact duplicates."""
    rows = list(enumerate(EDGE_CASE_TEXTS, first_id))
    return [
        *rows,
        rows[0],
        rows[4],
        (None, "no id"),
        (None, None),
        (first_id + 3, "the same id again"),
    ]
