"""Validate approximate aggregations against exact results and ML models on holdout users."""

import math
from datetime import datetime
from decimal import Decimal

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests.odd_sources import write_sources
from tests.support import row_multiset, expected_rows, create_df, settings
from tillhouse.domain import MID_YEAR
from tillhouse.operators.clustering import refine_clusters
from tillhouse.reports import queries
from tillhouse.reports.reorder_model import (
    evaluate_binary_predictions,
    fit_reorder_model,
)
from tillhouse.sources.grocery import GroceryTables


@pytest.fixture(params=["sample_folder", "odd_folder"])
def folder(request) -> str:
    return request.getfixturevalue(request.param)


def roc_auc(labels: pd.Series, scores: pd.Series) -> float:
    positives = (labels == 1).sum()
    negatives = (labels == 0).sum()
    return (
        (scores.rank()[labels == 1].sum() - positives * (positives + 1) / 2)
        / positives
        / negatives
    )


def log_loss(labels: pd.Series, scores: pd.Series | float) -> float:
    return -np.mean(np.log(np.where(labels == 1, scores, 1 - scores)))


def test_buyer_counts_are_within_five_percent_and_line_counts_are_exact(spark, folder):
    exact = {row[:2]: row[2:] for row in expected_rows("exact_category_buyers", folder)}
    estimates = queries.approx_category_buyers(spark, folder).collect()
    assert row_multiset(row[:2] for row in estimates) == row_multiset(exact)
    for category, period, line_count, buyer_count in estimates:
        exact_line_count, exact_buyer_count = exact[category, period]
        assert line_count == exact_line_count
        assert abs(buyer_count - exact_buyer_count) <= (
            max(2, 0.05 * exact_buyer_count) if exact_buyer_count else 0
        )


def test_lead_time_quantile_rank_error_is_within_half_a_percent(spark, folder):
    exact = dict(expected_rows("sorted_lead_times", folder))
    estimates = queries.approx_lead_time_quantiles(spark, folder).collect()
    assert row_multiset(row[:2] for row in estimates) == row_multiset(
        (period, len(hours)) for period, hours in exact.items()
    )
    for period, count, *quantiles in estimates:
        assert quantiles == sorted(quantiles)
        for q, estimate in zip((0.5, 0.9, 0.99), quantiles, strict=True):
            min_rank = max(math.floor((q - 0.005) * count), 1)
            max_rank = min(math.ceil((q + 0.005) * count) + 1, count)
            assert (
                exact[period][min_rank - 1] - 1e-9
                <= estimate
                <= exact[period][max_rank - 1] + 1e-9
            )


def test_clusters_converge_with_inertia_no_worse_than_spend_quartiles(spark, folder):
    clusters_df = queries.customer_rfm_clusters(spark, folder)
    expected_rfm = [
        (int(row[1]), *row[7:10])
        for row in expected_rows("mart_customer_rfm", folder)
        if row[7] is not None
    ]
    assert row_multiset(clusters_df.drop("cluster")) == row_multiset(expected_rfm)

    customers = clusters_df.toPandas().sort_values(["monetary", "customer_id"])
    log_rfm = np.log1p(
        customers[["recency", "frequency", "monetary"]]
        .astype(float)
        .clip(lower=0)
        .to_numpy()
    )
    points = (log_rfm - log_rfm.mean(axis=0)) / log_rfm.std(axis=0)
    labels = customers.cluster.to_numpy()
    indices = np.arange(len(points))

    def squared_distances(assignments: np.ndarray) -> np.ndarray:
        centroids = np.array(
            [points[assignments == label].mean(axis=0) for label in range(4)]
        )
        return ((points[:, None] - centroids) ** 2).sum(axis=2)

    quartiles = indices * 4 // len(points)
    assert set(labels) == {0, 1, 2, 3}
    assert (squared_distances(labels).argmin(axis=1) == labels).mean() >= 0.9
    assert (
        squared_distances(labels)[indices, labels].sum()
        <= squared_distances(quartiles)[indices, quartiles].sum()
    )


def test_clusters_are_independent_of_partitioning(spark, odd_folder):
    baseline = row_multiset(queries.customer_rfm_clusters(spark, odd_folder))
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        assert (
            row_multiset(queries.customer_rfm_clusters(spark, odd_folder)) == baseline
        )


def test_no_cluster_is_empty_when_most_points_are_identical(spark):
    values = [0.0] * 96 + [5.0, 6.0, 20.0, 40.0]
    points_df = create_df(
        spark,
        "x double, first int",
        [(x, rank * 4 // 100) for rank, x in enumerate(values)],
    )
    assignments = set(
        row_multiset(
            points_df.select("x", refine_clusters(points_df, ["x"], F.col("first"), 4))
        )
    )
    assert len(assignments) == len(set(values))
    assert {label for _, label in assignments} == {0, 1, 2, 3}


def test_customers_with_identical_rfm_share_one_cluster(spark, tmp_path):
    order_fields = {
        "order_date": datetime(2025, 3, 1),
        "total_amount": Decimal("0.70"),
        "extracted_at": MID_YEAR,
    }
    folder = write_sources(
        tmp_path,
        shop_customers=[
            {"customer_id": key, "extracted_at": MID_YEAR} for key in range(9)
        ],
        shop_orders=[
            {"order_id": key, "customer_id": key, **order_fields} for key in range(9)
        ],
    )
    assert list(
        row_multiset(
            queries.customer_rfm_clusters(spark, folder).select("cluster")
        ).values()
    ) == [9]


def test_reorder_model_scores_every_previously_purchased_product_per_user(
    spark, folder, either_size
):
    predictions = queries.grocery_reorder_model(spark, folder).collect()
    assert row_multiset(row[:5] for row in predictions) == row_multiset(
        row[:5] for row in expected_rows("reorder_candidates", folder)
    )
    assert all(0 <= row.probability <= 1 for row in predictions)


def test_reorder_model_matches_or_beats_baselines_on_holdout_users(
    spark, sample_folder
):
    source = GroceryTables(spark, sample_folder)
    model = fit_reorder_model(source.read("orders"), source.all_basket_lines())
    rates = {
        row[:2]: row[5] for row in expected_rows("reorder_candidates", sample_folder)
    }
    predictions = model.predictions().toPandas()
    predictions["rate"] = [
        rates[key]
        for key in zip(predictions.user_id, predictions.product_id, strict=True)
    ]
    holdout = predictions[predictions.split == "holdout"]
    base_rate = predictions[predictions.split == "fit"].label.mean()
    auc = roc_auc(holdout.label, holdout.probability)
    loss = log_loss(holdout.label, holdout.probability)

    assert len(holdout) >= 1_000
    assert auc >= roc_auc(holdout.label, holdout.rate) - 0.01
    assert loss < log_loss(holdout.label, base_rate)
    metrics = {row.predictor: row[1:] for row in model.holdout_quality().collect()}
    assert metrics["model"] == pytest.approx((len(holdout), auc, loss), abs=1e-9)
    assert metrics["base_rate"] == pytest.approx(
        (len(holdout), 0.5, log_loss(holdout.label, base_rate))
    )


def test_roc_auc_is_exact_for_tied_and_nearly_equal_scores(spark):
    rng = np.random.default_rng(0)
    labels = pd.Series(rng.integers(0, 2, 600))
    ranks = labels * 3 + rng.integers(0, 8, 600)
    predictors = {
        "whole range": ranks / 10,
        "close": 0.3 + ranks * 1e-9,
        "closest": 0.5 + ranks * 2.0**-53,
    }
    rows = [
        (name, *row)
        for name, scores in predictors.items()
        for row in zip(labels, scores, strict=True)
    ]
    metrics = evaluate_binary_predictions(
        create_df(spark, "predictor string, label int, score double", rows)
    ).collect()
    expected = pytest.approx((600, roc_auc(labels, ranks)), abs=1e-12)
    assert {row.predictor: (row.rows, row.roc_auc) for row in metrics} == dict.fromkeys(
        predictors, expected
    )


def test_holdout_labels_do_not_leak_into_reorder_model(spark, sample_folder):
    source = GroceryTables(spark, sample_folder)
    orders_df = source.read("orders")
    lines_df = source.all_basket_lines()
    filtered_lines_df = lines_df.join(
        orders_df.where("eval_set = 'train' AND user_id % 5 = 0"),
        "order_id",
        "left_anti",
    )
    scores_with_holdout, scores_without_holdout = (
        {
            row[:2]: row.probability
            for row in fit_reorder_model(orders_df, baskets_df).predictions().collect()
        }
        for baskets_df in (lines_df, filtered_lines_df)
    )
    assert scores_without_holdout == pytest.approx(scores_with_holdout, abs=1e-6)


@pytest.mark.parametrize(
    "query",
    [
        queries.approx_category_buyers,
        queries.approx_lead_time_quantiles,
        queries.customer_rfm_clusters,
        queries.grocery_reorder_model,
        queries.grocery_reorder_quality,
    ],
)
def test_empty_sources_return_no_estimates(spark, empty_folder, query):
    assert query(spark, empty_folder).collect() == []
