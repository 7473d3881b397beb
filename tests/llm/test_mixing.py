import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    random_text,
    with_conflicting_columns,
)
from tests.support import row_multiset, create_df, get_query_plan
from tillhouse.llm import mixing, queries

FEATURES_SCHEMA = "source string, lang string, topic int, n_tokens bigint, draw double"


def compute_token_shares(rows, column: str, weight_column: str = "probability") -> dict:
    token_counts = Counter()
    for row in rows:
        token_counts[row[column]] += row.n_tokens * row[weight_column]
    return {
        value: count / token_counts.total() for value, count in token_counts.items()
    }


def test_query_applies_temperature_scaling_to_all_marginals(spark, sample_folder):
    mixed_df = queries.calibrated_mix(spark, sample_folder)
    rows = mixed_df.withColumn("whole", F.lit(1)).collect()
    assert "Python" not in get_query_plan(mixed_df)
    assert len({row.doc_id for row in rows}) == len(rows) == 1_000
    for column, exponent in mixing.DEFAULT_TARGETS.items():
        scaled_weights = {
            value: share**exponent
            for value, share in compute_token_shares(rows, column, "whole").items()
        }
        expected = {
            value: weight / sum(scaled_weights.values())
            for value, weight in scaled_weights.items()
        }
        assert compute_token_shares(rows, column) == pytest.approx(expected, abs=1e-3)


def test_correlated_marginals_match_targets_in_expectation_and_in_sample(
    spark, as_if_large
):
    rng, rows = random.Random(0), []
    for _ in range(30_000):
        source = rng.choices(["web", "books", None], [6, 3, 1])[0]
        lang = rng.choices(["en", "de"], [4, 1] if source == "web" else [1, 1])[0]
        rows.append(
            (
                source,
                lang,
                rng.choice([0, 1, lang == "en"]) + 0,
                rng.randint(1, 99),
                rng.random(),
            )
        )
    uniform_targets = {"lang": {"en": 0.5, "de": 0.5}, "topic": {0: 0.5, 1: 0.5}}
    targets = {"source": {"web": 5, "books": 3, None: 2, "absent": 9}} | uniform_targets
    result_rows = mixing.draw_sample(
        create_df(spark, FEATURES_SCHEMA, rows), targets, budget=0.25
    ).collect()
    expected = {"source": {"web": 0.5, "books": 0.3, None: 0.2}} | uniform_targets
    for column, target in expected.items():
        assert compute_token_shares(result_rows, column) == pytest.approx(
            target, abs=1e-3
        )
        assert compute_token_shares(result_rows, column, "sampled") == pytest.approx(
            target, abs=0.02
        )
    assert compute_token_shares(result_rows, "sampled", "n_tokens")[
        True
    ] == pytest.approx(0.25, abs=0.02)


def test_rare_category_is_fully_sampled_and_unlisted_category_is_excluded(spark):
    rows = [
        ("big", "en", 0, 900, 0.5),
        ("scarce", "en", 0, 10, 0.999),
        ("unlisted", "en", 0, 90, 0.0),
    ]
    result_df = mixing.draw_sample(
        create_df(spark, FEATURES_SCHEMA, rows),
        {"source": {"big": 1, "scarce": 1}},
        budget=0.9,
    )
    actual = {
        row.source: (round(row.probability, 9), row.sampled)
        for row in result_df.filter("source != 'big'").collect()
    }
    assert actual == {"scarce": (1.0, True), "unlisted": (0.0, False)}
    assert result_df.filter("source = 'big'").first().probability == pytest.approx(0.5)


def test_sampling_edge_cases_preserves_columns_and_is_independent_of_partitioning(
    spark,
):
    rng = random.Random(1)
    rows = [
        (
            doc_id,
            random_text(rng, 30),
            rng.choice(["en", None]),
            rng.choice(["web", None]),
        )
        for doc_id in range(100)
    ]
    docs = with_conflicting_columns(documents(spark, rows + make_edge_case_rows()))
    proportional_targets = {"source": 1.0, "topic": 1.0}
    assert row_multiset(
        mixing.sample_mixture(docs, proportional_targets, budget=1)
    ) == row_multiset(docs)
    sample = row_multiset(mixing.sample_mixture(docs, proportional_targets))
    assert 30 < sample.total() < 80 and sample.items() < row_multiset(docs).items()
    assert (
        row_multiset(mixing.sample_mixture(docs.repartition(1), proportional_targets))
        == sample
    )


def test_handles_empty_input_and_rejects_out_of_range_budget(spark):
    assert mixing.sample_mixture(documents(spark, [])).isEmpty()
    with pytest.raises(ValueError, match="budget"):
        mixing.sample_mixture(documents(spark, []), budget=1.5)
