"""Quality filters with adaptive thresholds per language and source.

A fixed cutoff tuned for English prose rejects German compound words or programming forums. Instead, each signal's
quartiles are estimated per language and source, and a document fails if it is an outlier within its own group. Unlike
a percentile cutoff, interquartile range (IQR) bounds remove nothing from a clean group. Everything runs in the JVM.

The quantile sketch counts values in logarithmic buckets (DDSketch: Masson, Rim and Lee, 2019). Merging only adds
counts, so results are deterministic regardless of partitioning or task retries.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.llm.documents import (
    WORD,
    to_keyed_rows,
    hint_shuffle_hash,
    row_key,
    text_or_empty,
)
from tillhouse.operators.joins import skew_aware_join
from tillhouse.storage.scratch import materialize

GROUP_COLUMNS = ("lang", "source")
MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
REPEAT_NGRAM_SIZE = 3
SYMBOL_PATTERN = "[#*$%&|<>]"
NON_LETTER_PATTERN = r"[^\p{L}\p{M}\x20\x09-\x0D]"
# Limits the relative error of quartiles to about 0.5%, with fewer than 4,400 buckets for any ratio of counts.
BUCKET_WIDTH = 0.01


@dataclass(frozen=True)
class Rule:
    """An outlier rule on the signal `count` / `per`.

    Rejects values far above the group's quartiles, and values far below them if `also_below` is set. `least_spread`
    is a floor on the IQR, since the quartiles often coincide in clean text.
    """

    name: str
    count: str
    per: str
    least_spread: float
    also_below: bool = False

    @property
    def signal(self) -> Column:
        return F.zeroifnull(F.try_divide(self.count, self.per))


RULES = (
    Rule("word_length", "word_chars", "n_words", least_spread=0.75, also_below=True),
    Rule("symbols", "n_symbols", "n_words", least_spread=0.04),
    Rule("non_letters", "n_non_letters", "word_chars", least_spread=0.07),
    Rule("repeated_lines", "n_dup_lines", "n_lines", least_spread=0.15),
    Rule("repeated_words", "n_repeat_words", "n_words", least_spread=0.15),
)


def evaluate_quality(
    docs: DataFrame,
    rules: Sequence[Rule] = RULES,
    reach: float = 3.0,
    min_group: int = 50,
) -> DataFrame:
    """Return text metrics, `failed_rules` and a `kept` flag for each row of `docs` (doc_id, text, lang, source).

    A document is kept unless it fails the base rules in `compute_text_metrics`, or a signal is more than `reach` IQRs
    outside its group's quartiles; bounds are inclusive. A null language or source forms a regular group. Duplicate
    rows are each counted and get the same result. Other columns of `docs` are ignored.
    """
    metrics_df = compute_text_metrics(docs)
    bounds_df = materialize(
        fit_outlier_bounds(
            materialize(sketch(metrics_df, rules)), rules, reach, min_group
        )
    )
    keyed_df = metrics_df.withColumn("group", F.struct(*GROUP_COLUMNS))
    violations = [
        F.when(~rule.signal.between(*_get_rule_bounds(rule)), rule.name)
        for rule in rules
    ]
    evaluated_df = skew_aware_join(keyed_df, bounds_df, "group", "left").withColumn(
        "failed_rules", F.array_compact(F.array(violations))
    )
    passes_all_rules = ~F.col("base_failed") & (F.size("failed_rules") == 0)
    return evaluated_df.select(
        *metrics_df.columns, passes_all_rules.alias("kept"), "failed_rules"
    )


def keep_good(docs: DataFrame, **options) -> DataFrame:
    """Return the rows of `docs` that pass `evaluate_quality`, keeping all columns."""
    rejected_keys = (
        evaluate_quality(docs, **options).filter(~F.col("kept")).select("key")
    )
    return (
        to_keyed_rows(docs, *GROUP_COLUMNS)
        .join(hint_shuffle_hash(rejected_keys), "key", "left_anti")
        .select("row.*")
    )


def compute_text_metrics(docs: DataFrame) -> DataFrame:
    """Compute counts over each full text and apply the base rules. All counts are zero for null or empty text.

    `base_failed` flags texts that are too short for meaningful ratios or are more than half repetition. The result is
    materialized because pushing a filter into these expressions would recompute the arrays for every element.
    """
    words = F.regexp_extract_all(text_or_empty(), F.lit(WORD), 0)
    lines = F.filter(F.split(text_or_empty(), "\n"), lambda line: line.rlike(WORD))
    tokenized_df = docs.select(
        "doc_id",
        *GROUP_COLUMNS,
        row_key(*GROUP_COLUMNS),
        words.alias("words"),
        lines.alias("lines"),
    )
    metrics_df = _with_repeat_words(
        tokenized_df.withColumn("characters", F.array_join("words", ""))
    ).select(
        "doc_id",
        *GROUP_COLUMNS,
        "key",
        F.size("words").cast("long").alias("n_words"),
        F.length("characters").cast("long").alias("word_chars"),
        F.regexp_count("characters", F.lit(SYMBOL_PATTERN))
        .cast("long")
        .alias("n_symbols"),
        F.regexp_count("characters", F.lit(NON_LETTER_PATTERN))
        .cast("long")
        .alias("n_non_letters"),
        F.size("lines").cast("long").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines")))
        .cast("long")
        .alias("n_dup_lines"),
        "n_repeat_words",
    )
    is_repetitive = 100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col(
        "n_words"
    )
    return materialize(
        metrics_df.withColumn(
            "base_failed", (F.col("n_words") < MIN_WORDS) | is_repetitive
        )
    )


def sketch(measured: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Count the `documents` that pass the base rules per language, source, `rule` and signal `bucket`.

    A signal of zero maps to the null bucket. Each task pre-aggregates its rows and the counts are shuffled by bucket,
    so a large source causes no skew. Sketches from multiple crawls can be stored and merged with a union.
    """

    def bucketize(rule: Rule) -> Column:
        bucket = F.rint(F.log(rule.signal) / BUCKET_WIDTH).cast("int")
        return F.struct(F.lit(rule.name).alias("rule"), bucket.alias("bucket"))

    signals = measured.filter(~F.col("base_failed")).select(
        *GROUP_COLUMNS, F.inline(F.array(*map(bucketize, rules)))
    )
    return signals.groupBy(*GROUP_COLUMNS, "rule", "bucket").agg(
        F.count("*").alias("documents")
    )


def fit_outlier_bounds(
    sketches: DataFrame, rules: Sequence[Rule], reach: float, min_group: int
) -> DataFrame:
    """Return a struct of `low` and `high` bounds for each rule, per `group` of language and source.

    A group with fewer than `min_group` documents falls back to the quartiles of its language's merged sketches. If
    the language is also too small, no outlier bounds apply to the group.
    """
    language_key = F.struct("lang").alias("language")
    group_quartiles = _compute_quartiles(
        sketches, GROUP_COLUMNS, rules, min_group
    ).select(*GROUP_COLUMNS, language_key, F.col("quartiles").alias("own"))
    language_quartiles = _compute_quartiles(
        sketches, ["lang"], rules, min_group
    ).select(language_key, F.col("quartiles").alias("pooled"))

    def compute_bounds(rule: Rule) -> Column:
        q1, q3 = (F.coalesce("own", "pooled")[rule.name][index] for index in (0, 1))
        margin = reach * F.greatest(q3 - q1, F.lit(rule.least_spread))
        low = q1 - margin if rule.also_below else F.lit(0.0)
        return F.struct(low.alias("low"), (q3 + margin).alias("high")).alias(rule.name)

    return skew_aware_join(group_quartiles, language_quartiles, "language").select(
        F.struct(*GROUP_COLUMNS).alias("group"), *map(compute_bounds, rules)
    )


def _compute_quartiles(
    sketches: DataFrame, group_by: Sequence[str], rules: Sequence[Rule], min_group: int
) -> DataFrame:
    """Merge sketches per group. `quartiles` holds each rule's Q1 and Q3, or null for groups smaller than `min_group`."""
    merged_df = sketches.groupBy(*group_by, "rule", "bucket").agg(
        F.sum("documents").alias("documents")
    )
    doc_count = F.sum("documents")
    rule_window = Window.partitionBy(*group_by, "rule")
    ranked_df = merged_df.withColumns(
        {
            "rank": doc_count.over(rule_window.orderBy("bucket")),
            "total": doc_count.over(rule_window),
        }
    )

    def estimate_quartile(rule: Rule, quartile: int) -> Column:
        reaches_quartile = (F.col("rule") == rule.name) & (
            4 * F.col("rank") >= quartile * F.col("total")
        )
        return F.min(
            F.when(
                reaches_quartile, F.zeroifnull(F.exp(F.col("bucket") * BUCKET_WIDTH))
            )
        )

    quartiles = F.struct(
        *(
            F.array(estimate_quartile(rule, 1), estimate_quartile(rule, 3)).alias(
                rule.name
            )
            for rule in rules
        )
    )
    return ranked_df.groupBy(*group_by).agg(
        F.when(F.max("total") >= min_group, quartiles).alias("quartiles")
    )


def _get_rule_bounds(rule: Rule) -> tuple[Column, Column]:
    return F.col(rule.name)["low"], F.col(rule.name)["high"]


def _with_repeat_words(df: DataFrame) -> DataFrame:
    """Count the words covered by n-grams that repeat within a text. Sorting makes duplicates adjacent in O(n log n)."""
    words = F.col("words")
    ngrams = F.col("windows")
    starts = F.col("starts")

    def build_ngram(_: Column, start: Column) -> Column:
        text = F.concat_ws(
            " ", *(words[start + offset] for offset in range(REPEAT_NGRAM_SIZE))
        )
        return F.struct(text.alias("text"), start.alias("start"))

    def is_duplicate(ngram: Column, index: Column) -> Column:
        return (ngram["text"] == F.get(ngrams, index - 1)["text"]) | (
            ngram["text"] == F.get(ngrams, index + 1)["text"]
        )

    first_words = F.slice(
        words, 1, F.greatest(F.size(words) - (REPEAT_NGRAM_SIZE - 1), F.lit(0))
    )
    # Count each repeated n-gram's words only up to the start of the next one. `least` ignores the trailing null.
    word_counts = F.zip_with(
        starts,
        F.slice(starts, 2, F.size(starts)),
        lambda start, next_start: F.least(next_start - start, F.lit(REPEAT_NGRAM_SIZE)),
    )
    return (
        df.withColumn("windows", F.sort_array(F.transform(first_words, build_ngram)))
        .withColumn("starts", F.sort_array(F.filter(ngrams, is_duplicate)["start"]))
        .withColumn(
            "n_repeat_words",
            F.aggregate(word_counts, F.lit(0).cast("long"), lambda acc, x: acc + x),
        )
    )
