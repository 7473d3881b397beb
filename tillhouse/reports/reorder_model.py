"""Predict which previously bought products each grocery user will reorder in their next order.

A user's 'prior' orders are their purchase history. Their next order is a 'train' order, whose basket provides the
labels, or a 'test' order, whose basket is unknown. A logistic regression is fitted on 80% of the labelled users and
evaluated on the rest. To avoid target leakage, no feature uses the next order's basket.
"""

import logging
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.numbers import coalesce_zero, ratio
from tillhouse.operators.joins import skew_aware_join
from tillhouse.operators.skew import repartition_unless_skewed
from tillhouse.storage.scratch import materialize_measured

log = logging.getLogger(__name__)

# Users whose id is a multiple of this are held out.
HOLDOUT_EVERY = 5
REGULARISATION = 1e-3
MAX_ITERATIONS = 100
# Scores are quantised to SCORE_BITS bits and ranked by radix digit, capping each window partition at 65,536 rows.
SCORE_BITS = 62
DIGIT_BITS = 16


@dataclass(frozen=True)
class ReorderModel:
    """Materialized candidates, one per user and previously bought product, and the fitted probability expression."""

    candidates: DataFrame
    probability: Column
    base_rate: float

    def predictions(self) -> DataFrame:
        columns = ("user_id", "product_id", "times_bought", "split", "label")
        return self.candidates.select(*columns, self.probability.alias("probability"))

    def holdout_quality(self) -> DataFrame:
        """Return ROC AUC and log loss on the holdout set for the model and two baselines."""
        predictors = {
            "model": self.probability,
            "purchase_rate": F.col("rate"),
            "base_rate": F.lit(self.base_rate),
        }
        scores = F.explode(
            F.create_map(
                *(
                    arg
                    for name, score in predictors.items()
                    for arg in (F.lit(name), score)
                )
            )
        )
        holdout = self.candidates.filter(F.col("split") == "holdout")
        return evaluate_binary_predictions(
            holdout.select("label", scores.alias("predictor", "score"))
        )


def fit_reorder_model(orders: DataFrame, lines: DataFrame) -> ReorderModel:
    """Fit the model on grocery orders and basket lines. Fall back to the base rate unless both classes are present."""
    features = _feature_columns()
    fit_label = F.when(F.col("split") == "fit", F.col("label"))
    features_df = _build_candidates(orders, lines).withColumns(features)
    model_input = features_df.select(
        "user_id", "product_id", "times_bought", "split", "label", *features
    )
    candidates, label_counts = materialize_measured(
        model_input, labels=F.count(fit_label), bought=F.count_if(fit_label == 1)
    )
    base_rate = (
        label_counts["bought"] / label_counts["labels"]
        if label_counts["labels"]
        else 0.5
    )
    if label_counts["bought"] in (0, label_counts["labels"]):
        return ReorderModel(candidates, F.lit(base_rate), base_rate)

    assembler = VectorAssembler(inputCols=list(features), outputCol="features")
    train_df = assembler.transform(candidates.filter(F.col("split") == "fit"))
    model = LogisticRegression(
        regParam=REGULARISATION, maxIter=MAX_ITERATIONS, tol=1e-4
    ).fit(train_df)
    if model.summary.totalIterations >= MAX_ITERATIONS:
        log.warning(
            "The reorder model has not settled after %d iterations", MAX_ITERATIONS
        )
    weights = dict(zip(features, map(float, model.coefficients), strict=True))
    log.info("Reorder model: intercept %.3f, weights %s", model.intercept, weights)
    margin = sum(
        (F.col(name) * weight for name, weight in weights.items()),
        F.lit(model.intercept),
    )
    return ReorderModel(candidates, 1 / (1 + F.exp(-margin)), base_rate)


def evaluate_binary_predictions(predictions: DataFrame) -> DataFrame:
    """Return row count, ROC AUC and log loss per predictor, given `predictor`, `label` and a `score` in [0, 1].

    AUC counts concordant positive-negative pairs. The first differing radix digit orders a pair, so pairs are counted
    among scores with the same prefix and no task has to sort all of a predictor's scores. Ties count as 0.5.
    """
    is_positive = F.col("label") == 1
    likelihood = F.greatest(
        F.when(is_positive, F.col("score")).otherwise(1 - F.col("score")), F.lit(1e-15)
    )
    per_digit = predictions.withColumn(
        "dropped_bits", F.explode(F.lit(list(range(0, SCORE_BITS + 1, DIGIT_BITS))))
    )
    score_bucket = F.floor(
        F.col("score") * F.pow(F.lit(2.0), SCORE_BITS - F.col("dropped_bits"))
    )
    histogram = per_digit.groupBy(
        "predictor", "dropped_bits", score_bucket.alias("level")
    ).agg(
        F.count_if(is_positive).alias("positives"),
        F.count_if(~is_positive).alias("negatives"),
        F.sum(-F.log(likelihood)).alias("loss"),
    )
    is_last_digit = F.col("dropped_bits") == 0
    prefix_window = Window.partitionBy(
        "predictor", "dropped_bits", F.shiftright("level", DIGIT_BITS)
    ).orderBy("level")
    negatives_below = F.sum("negatives").over(prefix_window) - F.col(
        "negatives"
    ) * F.when(is_last_digit, 0.5).otherwise(1.0)
    positives, negatives, loss = (
        F.sum(F.when(is_last_digit, F.col(name)))
        for name in ("positives", "negatives", "loss")
    )
    return (
        histogram.withColumn("wins", F.col("positives") * negatives_below)
        .groupBy("predictor")
        .agg(
            (positives + negatives).alias("rows"),
            ratio(ratio(F.sum("wins"), positives), negatives).alias("roc_auc"),
            ratio(loss, positives + negatives).alias("log_loss"),
        )
    )


def _build_candidates(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Aggregate feature inputs per user and previously bought product, for users who have a next order."""
    is_prior = F.col("eval_set") == "prior"
    is_train = F.col("eval_set") == "train"
    is_next = F.col("eval_set").isin("train", "test")
    prior_order_number = F.when(is_prior, F.col("order_number"))
    order_cols = (
        "order_id",
        "user_id",
        "eval_set",
        "order_number",
        "days_since_prior_order",
    )
    orders = orders.filter(F.col("user_id").isNotNull()).select(*order_cols).distinct()
    user_stats = orders.groupBy("user_id").agg(
        F.count_if(is_prior).alias("past_orders"),
        F.max(prior_order_number).alias("latest_number"),
        F.sum(prior_order_number).alias("all_numbers"),
        F.max(F.when(is_next, F.col("days_since_prior_order"))).alias("days_to_next"),
        F.bool_or(is_next).alias("has_next"),
        F.bool_or(is_train).alias("labelled"),
    )
    distinct_lines = repartition_unless_skewed(
        lines.select("order_id", "product_id"), "order_id"
    ).distinct()
    purchases = (
        skew_aware_join(
            distinct_lines,
            orders.filter(is_prior | is_train),
            "order_id",
            skewed_like=lines,
        )
        .groupBy("user_id", "product_id")
        .agg(
            F.count_if(is_prior).alias("times_bought"),
            F.min(prior_order_number).alias("first_number"),
            F.max(prior_order_number).alias("last_number"),
            F.sum(prior_order_number).alias("numbers"),
            F.bool_or(is_train).alias("bought_again"),
        )
    )
    prior_purchases = purchases.filter(F.col("times_bought") > 0)
    is_holdout = F.col("user_id") % HOLDOUT_EVERY == 0
    return skew_aware_join(
        prior_purchases, user_stats.filter("has_next"), "user_id", skewed_like=orders
    ).withColumns(
        {
            "split": F.when(~F.col("labelled"), "score")
            .when(is_holdout, "holdout")
            .otherwise("fit"),
            "label": F.when(F.col("labelled"), F.col("bought_again").cast("int")),
        }
    )


def _feature_columns() -> dict[str, Column]:
    """Return the feature expressions by name. All are finite and non-null for any order numbers and day counts."""

    def clamp(value: Column, upper_bound: float) -> Column:
        return F.least(F.greatest(coalesce_zero(value), F.lit(0.0)), F.lit(upper_bound))

    def count_orders_since(order_number_col: str) -> Column:
        return clamp(
            F.col("latest_number").cast("bigint") - F.col(order_number_col), 1_000
        )

    times_bought = F.col("times_bought")
    past_orders = F.col("past_orders")
    return {
        "rate": ratio(times_bought, past_orders),
        "log_times": F.log(times_bought),
        "log_skipped": F.log1p(past_orders - times_bought),
        "bought_once": (times_bought == 1).cast("double"),
        "recent_rate": clamp(ratio(F.col("numbers"), F.col("all_numbers")), 1),
        "repeat_rate": clamp(
            (times_bought - 1) / (count_orders_since("first_number") + 2), 1
        ),
        "log_orders_since": F.log1p(count_orders_since("last_number")),
        "months_to_next": clamp(F.col("days_to_next") / 30, 1),
    }
