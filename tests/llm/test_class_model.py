import math
import random
import zlib
from collections import Counter
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import (
    documents,
    extract_lowercase_words,
    make_edge_case_rows,
    random_text,
    with_conflicting_columns,
)
from tests.support import SQL, assert_matches_sql
from tillhouse.llm import class_model, exchange, queries

PARTS_OF_SPEECH = [
    [f"{pos}{i}" for i in range(6)] for pos in ("article", "adjective", "noun", "verb")
]


def random_sentences(rng: random.Random, count: int) -> str:
    return " ".join(
        rng.choice(words) for _ in range(count) for words in PARTS_OF_SPEECH
    )


def get_unit_ids(model: class_model.ClassModel, words: list[str]) -> list[int]:
    return model.lexicon.look_up(pa.array(words, pa.string()))[0].tolist()


@pytest.fixture(scope="module")
def training_rows() -> list[tuple]:
    rng = random.Random(0)
    return [
        (doc_id, f"{random_sentences(rng, 8)} {random_text(rng, 4)}")
        for doc_id in range(60)
    ] + make_edge_case_rows()


@pytest.fixture(scope="module")
def model(spark, training_rows) -> class_model.ClassModel:
    """Train a model with a small `listed_words` limit so that most word lookups go through the join."""
    return class_model.train(
        with_conflicting_columns(documents(spark, training_rows)),
        classes=6,
        listed_words=30,
    )


def test_query_matches_unigram_sql_and_beats_baseline_on_held_out_docs(
    spark, sample_folder
):
    scores_df = queries.class_model_scores(spark, sample_folder)
    rows = scores_df.collect()
    held_out = [row for row in rows if zlib.crc32(str(row.doc_id).encode()) % 7 == 2]
    held_out_cte = f"WITH held_out_ids AS (SELECT unnest({[row.doc_id for row in held_out]}) AS doc_id)"
    statement = f"{held_out_cte} SELECT * FROM ({SQL.statement('unigram_scores')})"
    assert_matches_sql(scores_df.drop("score", "perplexity"), statement, sample_folder)
    assert (
        sum(row.base_score for row in held_out) < sum(row.score for row in held_out) < 0
    )


def test_exchange_clustering_recovers_parts_of_speech(model):
    classes = [
        set(model.probabilities.classes[get_unit_ids(model, words)])
        for words in PARTS_OF_SPEECH
    ]
    assert [len(class_ids) for class_ids in classes] == [1, 1, 1, 1]
    assert len(set.union(*classes)) == 4


def test_all_frequent_words_are_clustered_by_context(spark):
    # Synthetic nouns and verbs share suffixes and outnumber `listed_words`, and some are too long to be listed.
    words_by_pos = {
        pos: [f"{pos}{n}{'x' * (40 if n % 100 == 0 else 3)}" for n in range(2_500)]
        for pos in ("noun", "verb")
    }
    texts = [
        f"the {noun} will {verb}"
        for noun, verb in zip(*words_by_pos.values(), strict=True)
    ] * 10
    trained_model = class_model.train(
        documents(spark, enumerate(texts)), classes=8, listed_words=1_000
    )
    units = {row.word: row.unit for row in trained_model.units.collect()}
    assert sorted(units.values()) == list(
        range(class_model.FIRST_WORD_UNIT, class_model.FIRST_WORD_UNIT + 5_002)
    )
    noun_classes, verb_classes = (
        {trained_model.probabilities.classes[units[word]] for word in words}
        for words in words_by_pos.values()
    )
    assert noun_classes.isdisjoint(verb_classes)


def test_classes_are_independent_of_listed_words_and_block_size(
    spark, model, training_rows, as_if_large, monkeypatch
):
    monkeypatch.setattr(exchange, "BLOCK_TOKENS", 200)
    small_lexicon_model = class_model.train(
        documents(spark, training_rows), classes=6, listed_words=5
    )
    assert (
        small_lexicon_model.probabilities.classes.tolist()
        == model.probabilities.classes.tolist()
    )
    docs = documents(spark, [*training_rows, (2_000, "noun1 never seen verb2")])
    actual, expected = (
        sorted(row.score for row in scorer.score(docs).collect())
        for scorer in (small_lexicon_model, model)
    )
    assert actual == pytest.approx(expected)


def test_unseen_text_has_lower_perplexity_than_shuffled_text(spark, model):
    words = random_sentences(rng := random.Random(1), 50).split()
    rows = [(1, " ".join(words)), (2, " ".join(rng.sample(words, len(words))))]
    ordered, shuffled = model.score(documents(spark, rows)).orderBy("doc_id").collect()
    assert ordered.base_score == pytest.approx(shuffled.base_score)
    assert ordered.perplexity < 7 and shuffled.perplexity > 100


def test_next_token_probabilities_sum_to_one(model):
    words, counts = zip(*model.vocabulary.collect(), strict=True)
    units = np.array(
        [*get_unit_ids(model, list(words)), *range(class_model.FIRST_WORD_UNIT)]
    )
    counts = np.array([*counts, *[0] * class_model.FIRST_WORD_UNIT])
    for previous_unit in (
        class_model.END_UNIT,
        *get_unit_ids(model, ["noun1", "unseen"]),
    ):
        log_probs = model.probabilities.log10(
            np.full(len(units), previous_unit), units, counts
        )
        assert (10**log_probs).sum() == pytest.approx(1)


def test_scores_match_per_token_reference_including_edge_cases(
    spark, model, training_rows, either_size
):
    counts = Counter(
        word
        for _, text in training_rows
        for word in [*extract_lowercase_words(text), None]
    )
    rows = [*training_rows, (2_000, "noun1 never seen " * 400), (2_001, "one " * 50)]

    def expected_scores(doc_id: int, text: str) -> tuple:
        words = extract_lowercase_words(text)
        units = [
            class_model.END_UNIT,
            *get_unit_ids(model, words),
            class_model.END_UNIT,
        ]
        word_counts = [counts[word] for word in words]
        base_score = sum(
            math.log10((n + 1) / (counts.total() + len(counts) + 1))
            for n in [*word_counts, counts[None]]
        )
        score = model.probabilities.log10(
            np.array(units[:-1]), np.array(units[1:]), np.array([*word_counts, 0])
        ).sum()
        return (
            doc_id,
            len(words) + 1,
            np.count_nonzero(word_counts) + 1,
            round(base_score, 5),
            round(score, 5),
        )

    scored_rows = model.score(
        with_conflicting_columns(documents(spark, rows))
    ).collect()
    actual = [
        (*row[:3], round(row.base_score, 5), round(row.score, 5)) for row in scored_rows
    ]
    assert Counter(actual) == Counter(expected_scores(*row) for row in rows)


def test_best_class_matches_brute_force():
    rng, num_classes = np.random.default_rng(0), 4
    units = [0, *rng.integers(0, 9, 400) ** 2 // 8, 0]
    assignments = np.array([0, *rng.integers(1, num_classes, 8)])

    def count_class_bigrams(class_by_unit: np.ndarray) -> np.ndarray:
        counts = np.zeros((num_classes, num_classes))
        np.add.at(counts, (class_by_unit[units[:-1]], class_by_unit[units[1:]]), 1)
        return counts

    for unit in set(units) - {0}:
        predecessor_counts = np.bincount(
            [assignments[a] for a, b in pairwise(units) if b == unit != a],
            minlength=num_classes,
        )
        successor_counts = np.bincount(
            [assignments[b] for a, b in pairwise(units) if a == unit != b],
            minlength=num_classes,
        )
        self_transitions = sum(a == b == unit for a, b in pairwise(units))
        candidate_counts = [
            count_class_bigrams(np.where(np.arange(9) == unit, class_id, assignments))
            for class_id in range(1, num_classes)
        ]
        expected = 1 + np.argmax(
            [exchange.log_likelihood(counts) for counts in candidate_counts]
        )
        assert (
            exchange.best_class(
                count_class_bigrams(assignments),
                assignments[unit],
                predecessor_counts,
                successor_counts,
                self_transitions,
            )
            == expected
        )


def test_model_trained_on_empty_corpus_scores_any_text(spark):
    empty_model = class_model.train(documents(spark, []))
    (scored_row,) = empty_model.score(documents(spark, [(1, "two words")])).collect()
    assert scored_row[:4] == (1, 3, 0, 0.0)
    assert scored_row.perplexity == pytest.approx(class_model.FIRST_WORD_UNIT)
    assert empty_model.score(documents(spark, [])).isEmpty()
