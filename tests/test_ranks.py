import math
import random
from fractions import Fraction

import pytest

from tests.support import create_df, settings
from tillhouse.operators.ranks import quantile, add_cumulative_counts, add_ntile


@pytest.mark.parametrize("share", [Fraction(1, 2), Fraction(9, 10)])
def test_quantile_uses_nearest_rank_method(spark, share):
    rng = random.Random(0)
    groups = {
        size: sorted(rng.randint(-5, 20) for _ in range(size))
        for size in (1, 2, 9, 10, 11, 70)
    }
    rows = [
        (group, value) for group, values in groups.items() for value in (*values, None)
    ] + [(None, None)]
    histogram_df = create_df(spark, "g int, v int", rows).groupBy("g", "v").count()
    quantiles_df = (
        add_cumulative_counts(histogram_df, "g", "v", "count")
        .groupBy("g")
        .agg(quantile("v", share))
    )
    expected = {
        size: values[math.ceil(size * share) - 1] for size, values in groups.items()
    }
    assert dict(quantiles_df.collect()) == expected | {None: None}


def test_ntile_follows_global_sort_order_across_partitions(spark):
    rows = [(row_id * 37 % 11, row_id) for row_id in range(103)]
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        actual = add_ntile(
            create_df(spark, "value int, id int", rows), ["value", "id"], 4, "group"
        ).collect()
    assert sorted(actual) == [
        (*row, rank * 4 // 103) for rank, row in enumerate(sorted(rows))
    ]
