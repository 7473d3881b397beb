import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import DataFrame

from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    random_text,
    with_conflicting_columns,
    extract_words,
)
from tests.support import SQL, assert_matches_sql, row_multiset, create_df
from tillhouse.llm import quality, queries
from tillhouse.llm.documents import read_table

COUNT_COLUMNS = (
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def expected_counts(doc_id: int | None, text: str | None) -> tuple:
    words = extract_words(text)
    lines = [line for line in (text or "").split("\n") if extract_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    n_repeat_words = len(
        {
            start + offset
            for start, trigram in enumerate(trigrams)
            if counts[trigram] > 1
            for offset in range(3)
        }
    )
    n_symbols, base_failed = len(re.findall("[#*$%&|<>]", text or "")), len(
        words
    ) < 50 or 2 * n_repeat_words > len(words)
    return (
        doc_id,
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        base_failed,
    )


def tagged(text: str) -> str:
    return text.replace(" ", " #")


def test_query_matches_sql_counts_and_agrees_with_labels(spark, sample_folder):
    result_df = queries.quality_verdicts(spark, sample_folder)
    assert_matches_sql(
        result_df.select(*COUNT_COLUMNS), SQL.statement("quality_counts"), sample_folder
    )
    labeled_df = result_df.filter("NOT base_failed").join(
        read_table(spark, sample_folder, "labels"), "doc_id"
    )
    confusion_matrix = row_multiset(labeled_df.select("quality", "kept"))
    assert confusion_matrix[1, False] <= 0.01 * confusion_matrix[1, True]
    assert confusion_matrix[0, True] <= 0.05 * confusion_matrix[0, False]


def test_counts_match_reference_implementation(spark):
    rng = random.Random(0)
    fragments = ("a ", "A ", "b\t", "<é😀> ", "\n", "\r\n", " \n", "a ", "\x0b", "\x0c")
    rows = [
        (doc_id, "".join(rng.choices(fragments, k=doc_id))) for doc_id in range(150)
    ] + make_edge_case_rows()
    distinct_words = [f"w{i}" for i in range(60)]
    rows += [
        (-num_repeated, " ".join(distinct_words + distinct_words[:num_repeated]))
        for num_repeated in (20, 21)
    ]
    rows += [(-1, "ab c d " * 40_000), (-2, random_text(rng, 100_000))]
    metrics_df = quality.compute_text_metrics(
        with_conflicting_columns(documents(spark, rows))
    )
    assert row_multiset(metrics_df.select(*COUNT_COLUMNS)) == row_multiset(
        expected_counts(*row) for row in rows
    )


def test_outlier_bounds_depend_on_language_and_source(spark, either_size):
    rng, rows = random.Random(1), []
    for lang, source, transform in (
        ("en", "books", str),
        ("en", None, str),
        ("en", "forum", tagged),
        (None, None, str),
    ):
        group_size = 60 if transform is tagged else 150
        rows += [
            (len(rows) + i, transform(random_text(rng, 80)), lang, source)
            for i in range(group_size)
        ]
    groups = [
        ("en", "books"),
        ("en", None),
        (None, None),
        ("en", "tiny"),
        ("en", "forum"),
        ("rare", "tiny"),
    ]
    tagged_rows = [
        (-1 - i, tagged(random_text(rng, 80)), *group) for i, group in enumerate(groups)
    ]
    rejected_rows = (
        quality.evaluate_quality(documents(spark, rows + tagged_rows))
        .filter("NOT kept")
        .collect()
    )
    assert {row.doc_id: row.failed_rules for row in rejected_rows} == dict.fromkeys(
        (-1, -2, -3, -4), ["symbols"]
    )


def test_merged_sketches_give_same_bounds_as_combined_data(spark):
    rng = random.Random(3)
    texts = [
        [transform(random_text(rng, 60)) for _ in range(40)]
        for transform in (str, tagged)
    ]
    metrics_dfs = [
        quality.compute_text_metrics(documents(spark, enumerate(crawl)))
        for crawl in texts
    ]
    per_crawl_sketches = DataFrame.union(*map(quality.sketch, metrics_dfs))
    combined_sketch = quality.sketch(DataFrame.union(*metrics_dfs))
    actual, expected = (
        quality.fit_outlier_bounds(sketches, quality.RULES, 3.0, 50).collect()
        for sketches in (per_crawl_sketches, combined_sketch)
    )
    assert actual == expected and actual[0].symbols.high > 3


def test_bounds_match_exact_quartiles_and_are_independent_of_partitioning(spark):
    rng = random.Random(4)
    rule = quality.Rule("ratio", "part", "whole", least_spread=0, also_below=True)
    numerators_by_source = {
        "wide": [int(rng.lognormvariate(8, 3)) for _ in range(20_000)],
        "mostly zero": [0] * 600 + list(range(400)),
    }
    rows = [
        ("en", source, False, numerator, 1_000)
        for source, values in numerators_by_source.items()
        for numerator in values
    ]
    metrics_df = create_df(
        spark,
        "lang string, source string, base_failed boolean, part bigint, whole bigint",
        rows,
    )
    sketches = (
        quality.sketch(metrics_df.repartition(num_partitions), [rule])
        for num_partitions in (1, 7)
    )
    single_partition_bounds, multi_partition_bounds = (
        row_multiset(quality.fit_outlier_bounds(sketch, [rule], reach=0, min_group=1))
        for sketch in sketches
    )
    assert single_partition_bounds == multi_partition_bounds and len(
        single_partition_bounds
    ) == len(numerators_by_source)
    for group, bounds in single_partition_bounds:
        exact_quartiles = (
            np.quantile(
                numerators_by_source[group.source], [0.25, 0.75], method="inverted_cdf"
            )
            / 1_000
        )
        assert list(bounds) == pytest.approx(exact_quartiles.tolist(), rel=0.0051)


def test_filter_keeps_all_clean_rows_and_preserves_columns(spark):
    rng = random.Random(2)
    clean_rows = [(i % 70 or None, random_text(rng, 50 + i)) for i in range(80)]
    clean_rows += clean_rows[:5]
    low_quality_rows = [
        (1, tagged(random_text(rng, 60))),
        (None, random_text(rng, 400).replace("a ", "a").replace("e ", "e") * 2),
    ]
    filtered_df = quality.keep_good(
        with_conflicting_columns(
            documents(spark, clean_rows + low_quality_rows + make_edge_case_rows())
        )
    )
    assert row_multiset(filtered_df) == row_multiset(
        with_conflicting_columns(documents(spark, clean_rows))
    )


def test_handles_empty_input(spark):
    assert quality.keep_good(documents(spark, [])).isEmpty()
