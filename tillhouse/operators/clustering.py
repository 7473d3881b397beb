"""K-means clustering initialized from a given cluster assignment.

Spark ML samples its initial centroids per partition, so its results depend on how the input is partitioned.
Starting from a given assignment makes the result deterministic, and never worse than that assignment.
"""

import logging
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

log = logging.getLogger(__name__)

MAX_ITERATIONS = 100
# Clustering has converged once at most this fraction of points is closer to another cluster's centroid.
CONVERGENCE_TOLERANCE = 0.02

Centroids = dict[int, Sequence[float]]


def refine_clusters(
    points: DataFrame,
    feature_cols: Sequence[str],
    initial_label: Column,
    num_clusters: int,
) -> Column:
    """Refine an initial cluster assignment with Lloyd's algorithm and return each point's zero-based label.

    Each iteration is a single aggregation with one row per cluster. Identical points get the same label, and no
    cluster is empty if there are at least `num_clusters` distinct points.
    """
    label = previous_label = initial_label
    for iteration in range(MAX_ITERATIONS):
        stats_df = points.groupBy(label.alias("label")).agg(
            # Round away floating-point differences caused by the order in which partial sums are merged.
            F.array(*(F.round(F.avg(name), 9) for name in feature_cols)).alias("mean"),
            F.count("*").alias("size"),
            F.count_if(label != previous_label).alias("moved"),
        )
        stats = stats_df.collect()
        num_reassigned = sum(row.moved for row in stats)
        num_points = sum(row.size for row in stats)
        max_reassigned = (
            CONVERGENCE_TOLERANCE * num_points if len(stats) == num_clusters else 0
        )
        if not stats or (iteration > 1 and num_reassigned <= max_reassigned):
            break
        centroids = {row.label: row.mean for row in stats}
        for empty_label in sorted(set(range(num_clusters)) - set(centroids)):
            centroids[empty_label] = _farthest_point(points, feature_cols, centroids)
        previous_label = label
        label = _nearest_centroid(feature_cols, centroids)["label"]
    else:
        log.warning("The clusters have not settled after %d iterations", MAX_ITERATIONS)
    return label


def _nearest_centroid(feature_cols: Sequence[str], centroids: Centroids) -> Column:
    """Return a struct of the squared `distance` to the nearest centroid and its `label`."""

    def distance_sql(centroid: Sequence[float]) -> str:
        deltas = (
            f"({name} - double({value!r}))"
            for name, value in zip(feature_cols, centroid, strict=True)
        )
        return " + ".join(f"{delta} * {delta}" for delta in deltas)

    candidates = (
        f"struct({distance_sql(mean)} AS distance, {label} AS label)"
        for label, mean in centroids.items()
    )
    return F.expr(f"array_min(array({', '.join(candidates)}))")


def _farthest_point(
    points: DataFrame, feature_cols: Sequence[str], centroids: Centroids
) -> Sequence[float]:
    candidate = F.struct(
        _nearest_centroid(feature_cols, centroids)["distance"],
        F.array(*feature_cols).alias("point"),
    )
    return points.agg(F.max(candidate)["point"]).first()[0]
