"""Surrogate key generation, key comparison and range bucketing."""

import json
from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql import functions as F


def surrogate_key(source: Column | str, *id_cols: str) -> Column:
    """Return the lowercase hex MD5 of the '|'-delimited source tag and id columns, or null if any id is null."""
    parts = [F.lit(source)]
    for col_name in id_cols:
        parts += [F.lit("|"), F.col(col_name).cast("string")]
    return F.md5(F.concat(*parts))


def binary_key(col_name: str) -> Column:
    """Convert a surrogate key to 16 bytes. Hex text does not compress in a shuffle, so this halves its size."""
    return F.unhex(col_name)


def null_safe_equal(left_cols: Sequence[str], right_cols: Sequence[str]) -> Column:
    """Check that two lists of columns are pairwise equal, treating nulls as equal."""
    return reduce(
        and_,
        (
            F.col(a).eqNullSafe(F.col(b))
            for a, b in zip(left_cols, right_cols, strict=True)
        ),
    )


def bucket_index(value: Column, boundaries: Sequence, sql_type: str) -> Column:
    """Count the sorted `boundaries` (of type `sql_type`) that are at most `value`, using binary search."""
    boundary_array = F.from_json(
        F.lit(json.dumps(list(boundaries))), f"array<{sql_type}>"
    )
    steps = F.lit([1 << power for power in range(len(boundaries).bit_length(), -1, -1)])

    def advance(index: Column, step: Column) -> Column:
        return F.when(
            F.get(boundary_array, index + step - 1) <= value, index + step
        ).otherwise(index)

    return F.aggregate(steps, F.lit(0), advance)
