"""Sample a corpus to match target source, language and topic distributions simultaneously.

Reweighting by source alone also shifts the language and topic distributions. Iterative proportional fitting, or raking
(Deming and Stephan, 1940), rescales the cells of their contingency table one margin at a time until all margins match.
Each document is then sampled with its cell's probability. Token counts are aggregated once and the documents
themselves are never grouped; all steps are DataFrame operations.
"""

import logging
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.documents import WORD, text_or_empty
from tillhouse.operators.joins import skew_aware_join
from tillhouse.storage.scratch import Workspace, materialize

log = logging.getLogger(__name__)

# Target distribution for one column: a weight per value, or an exponent for temperature sampling.
Target = Mapping[str | None, float] | float

DEFAULT_TARGETS: Mapping[str, Target] = {"source": 0.5, "lang": 0.7, "topic": 0.8}
NUM_TOPICS = 8
CONTENT_WORD_PATTERN = r"\p{L}{7,}"
# Without a cap, the weight of a value with fewer tokens than its target would grow without bound.
MAX_WEIGHT = 1e12
DRAW_BITS = 53


def minhash_topic(num_topics: int = NUM_TOPICS) -> Column:
    """Assign a coarse topic to unlabeled text by bucketing the MinHash of its long words.

    Two texts share a MinHash with probability equal to the Jaccard similarity of those words. The topic is null for
    a text without long words.
    """
    words = F.regexp_extract_all(text_or_empty(), F.lit(CONTENT_WORD_PATTERN), 0)
    return F.pmod(
        F.array_min(F.transform(words, lambda word: F.xxhash64(word))), num_topics
    ).cast("int")


def sampling_features(topic: Column | None = None, seed: int = 0) -> list[Column]:
    """Return the columns needed for sampling: labels, `n_tokens` and a deterministic `draw` in [0, 1).

    `n_tokens` is the word count plus one end marker, so it is 1 for null or empty text. Duplicate rows get the same draw.
    """
    draw = F.shiftrightunsigned(
        F.xxhash64(F.lit(seed), "doc_id", "text"), 64 - DRAW_BITS
    ) / float(1 << DRAW_BITS)
    return [
        F.col("source"),
        F.col("lang"),
        (minhash_topic() if topic is None else topic).alias("topic"),
        (F.regexp_count(text_or_empty(), F.lit(WORD)).cast("long") + 1).alias(
            "n_tokens"
        ),
        draw.alias("draw"),
    ]


def sample_mixture(
    docs: DataFrame,
    targets: Mapping[str, Target] = DEFAULT_TARGETS,
    budget: float = 0.5,
    topic: Column | None = None,
    seed: int = 0,
) -> DataFrame:
    """Sample `docs` (doc_id, text, lang, source) with the probabilities from `calibrate`, keeping all columns."""
    features_df = docs.select(
        F.struct("*").alias("row"), *sampling_features(topic, seed)
    )
    return draw_sample(features_df, targets, budget).filter("sampled").select("row.*")


def draw_sample(
    features_df: DataFrame,
    targets: Mapping[str, Target] = DEFAULT_TARGETS,
    budget: float = 0.5,
) -> DataFrame:
    """Add the calibrated `probability` and a `sampled` flag to rows that have the `sampling_features` columns."""
    cells = calibrate(features_df, targets, budget).select("cell", "probability")
    weighted_df = skew_aware_join(
        features_df.withColumn("cell", _cell_key(list(targets))), cells, "cell", "left"
    )
    return weighted_df.select(
        *features_df.columns,
        "probability",
        (F.col("draw") < F.col("probability")).alias("sampled")
    )


def calibrate(
    features_df: DataFrame,
    targets: Mapping[str, Target],
    budget: float,
    tolerance: float = 1e-3,
    max_iterations: int = 50,
) -> DataFrame:
    """Return `tokens` and the sampling `probability` per `cell`, the array of a row's target column values.

    `budget` is the expected fraction of all tokens to sample. Null is treated as a regular value. Weights are
    normalised over the observed values, and values without a weight are never sampled. Sampling is without
    replacement, so a value with fewer tokens than its target is included in full. Fitting stops when an iteration
    changes no probability by more than `tolerance`, or with a warning after `max_iterations`. If targets conflict,
    the last one takes precedence.
    """
    if not targets or not 0 < budget <= 1:
        raise ValueError(
            "Give at least one target, and a budget above 0 and at most 1."
        )
    probability = F.least("weight", F.lit(1.0))
    with Workspace(features_df.sparkSession, "mixing") as workspace:
        cell_totals = features_df.groupBy(_cell_key(list(targets)).alias("cell")).agg(
            F.sum("n_tokens").alias("tokens")
        )
        cells, metrics = workspace.store_measured(
            cell_totals.withColumn("weight", F.lit(float(budget))),
            tokens=F.sum("tokens"),
        )
        margin_targets = [
            workspace.store(
                _compute_target_tokens(
                    cells, margin, target, budget * (metrics["tokens"] or 0)
                )
            )
            for margin, target in enumerate(targets.values())
        ]
        for _ in range(max_iterations):
            cells = cells.withColumn("before", probability)
            for margin, target_tokens in enumerate(margin_targets):
                max_change = F.max(F.abs(probability - F.col("before")))
                cells, metrics = workspace.store_measured(
                    _rake_margin(cells, margin, target_tokens, probability),
                    change=max_change,
                )
            if (metrics["change"] or 0) <= tolerance:
                break
        else:
            log.warning(
                "After %d sweeps, probabilities still change by %.2g",
                max_iterations,
                metrics["change"],
            )
        return materialize(
            cells.select("cell", "tokens", probability.alias("probability"))
        )


def _cell_key(columns: Sequence[str]) -> Column:
    """Build a null-safe join key: the array itself is never null, and its null elements compare equal in a join."""
    return F.array(*(F.col(name).cast("string") for name in columns))


def _margin_value(margin: int) -> Column:
    return F.slice("cell", margin + 1, 1).alias("value")


def _compute_target_tokens(
    cells: DataFrame, margin: int, target: Target, token_budget: float
) -> DataFrame:
    """Allocate `token_budget` across the values of one margin."""
    if isinstance(target, Mapping):
        entries = [
            (F.array(F.lit(value).cast("string")), F.lit(float(weight)))
            for value, weight in target.items()
        ]
        weights = F.create_map(*(part for entry in entries for part in entry))
        weight = F.coalesce(F.try_element_at(weights, F.col("value")), F.lit(0.0))
    else:
        weight = F.pow("tokens", F.lit(target))
    margin_totals = cells.groupBy(_margin_value(margin)).agg(
        F.sum("tokens").alias("tokens")
    )
    total_weight = margin_totals.agg(F.sum(weight)).first()[0] or 1.0
    return margin_totals.select(
        "value", (weight * (token_budget / total_weight)).alias("wanted")
    )


def _rake_margin(
    cells: DataFrame, margin: int, target_tokens: DataFrame, probability: Column
) -> DataFrame:
    """Scale cell weights by the ratio of target to expected tokens for each value of one margin."""
    expected_tokens = cells.groupBy(_margin_value(margin)).agg(
        F.sum(F.col("tokens") * probability).alias("expected")
    )
    factor = F.coalesce(F.try_divide("wanted", "expected"), F.lit(0.0))
    factors = expected_tokens.join(target_tokens, "value").select(
        "value", factor.alias("factor")
    )
    weight = F.least(F.col("weight") * F.col("factor"), F.lit(MAX_WEIGHT))
    scaled_cells = skew_aware_join(
        cells.select("*", _margin_value(margin)), factors, "value"
    ).withColumn("weight", weight)
    return scaled_cells.select(cells.columns)
