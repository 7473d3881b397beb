import random
from collections import Counter
from fractions import Fraction
from itertools import combinations

import pytest

from tests.support import create_df
from tillhouse.operators.baskets import STRIP_WIDTH, find_frequent_pairs

SCHEMA = "basket bigint, item bigint"


@pytest.mark.parametrize(
    ("min_support", "threshold"), [(Fraction(1, 2000), 2), (Fraction(1, 10), 5)]
)
def test_pair_counts_are_exact_with_large_baskets(
    spark, either_size, min_support, threshold
):
    rng = random.Random(0)
    baskets = [range(STRIP_WIDTH + 30)] * 2 + [
        rng.choices(range(-3, 12), k=5) for _ in range(40)
    ]
    lines = [
        (basket_id, item) for basket_id, items in enumerate(baskets) for item in items
    ]
    pair_counts = Counter(
        pair for items in baskets for pair in combinations(sorted(set(items)), 2)
    )
    pairs_df = find_frequent_pairs(
        create_df(spark, SCHEMA, lines), 2, min_support
    ).select("a", "b", "baskets")
    assert sorted(pairs_df.collect()) == sorted(
        (*pair, count) for pair, count in pair_counts.items() if count >= threshold
    )


def test_association_metrics_include_single_item_baskets(spark):
    lines_df = create_df(
        spark, SCHEMA, [(1, 7), (1, 8), (2, 7), (2, 8), (2, 8), (3, 7), (4, 7), (5, 9)]
    )
    (pair,) = find_frequent_pairs(lines_df, 2, Fraction(1, 100)).collect()
    assert tuple(pair) == pytest.approx((7, 8, 2, 2 / 5, 2 / 4, 2 / 2, 1.25))
