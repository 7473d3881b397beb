import pytest
from pyspark.sql import functions as F

from tests.support import row_multiset, create_df, get_query_plan, settings
from tillhouse.operators.joins import (
    BYTES_PER_ID,
    join_one_to_many,
    filter_by_ids,
    skew_aware_join,
)
from tillhouse.operators.skew import repartition_unless_skewed, build_hot_key_condition
from tillhouse.storage.scratch import materialize

# Keys 1, 2 and null are hot keys; 2 and null have no matching dimension row.
FACT_ROWS = [(key, number % 7) for key in (1, 2, None) for number in range(50)] + [
    (3, 0),
    (3, 0),
    (4, 0),
]
DIMENSION_ROWS = [(1, "a"), (3, "c"), (5, "e")]


@pytest.fixture
def many(spark):
    return create_df(spark, "key bigint, number int", FACT_ROWS)


@pytest.fixture
def one(spark):
    return create_df(spark, "key bigint, name string", DIMENSION_ROWS)


def test_hot_key_detection_skips_small_inputs(many):
    assert build_hot_key_condition(many, ["key"]) is None


def test_null_can_be_a_hot_key(many, as_if_large):
    assert set(
        row_multiset(many.filter(build_hot_key_condition(many, ["key"])).select("key"))
    ) == {(1,), (2,), (None,)}


@pytest.mark.parametrize("how", ["inner", "left"])
def test_skew_aware_join_matches_regular_join(many, one, either_size, how):
    names_by_key = dict(DIMENSION_ROWS)
    expected = [
        (key, number, names_by_key.get(key))
        for key, number in FACT_ROWS
        if how == "left" or key in names_by_key
    ]
    assert row_multiset(skew_aware_join(many, one, "key", how)) == row_multiset(
        expected
    )


def test_skew_aware_join_supports_mixed_key_nullability_and_map_columns(
    spark, as_if_large
):
    fact_df = spark.range(60).select(
        F.array(F.lit(1)).alias("key"), F.create_map(F.lit("id"), "id").alias("tags")
    )
    assert (
        skew_aware_join(
            fact_df, create_df(spark, "key array<int>", [([1],)]), "key"
        ).count()
        == 60
    )


def test_skew_aware_join_rejects_mismatched_key_types(many, one):
    with pytest.raises(TypeError, match="same type"):
        skew_aware_join(many, one.withColumn("key", F.col("key").cast("int")), "key")


def test_one_to_many_join_keeps_unmatched_parent_once(many, one, either_size):
    expected = [
        (key, dict(DIMENSION_ROWS)[key], number)
        for key, number in FACT_ROWS
        if key in (1, 3)
    ] + [(5, "e", None)]
    assert row_multiset(
        join_one_to_many(one, many, "key").select("key", "name", "number")
    ) == row_multiset(expected)


def test_skew_aware_join_distributes_hot_key_across_partitions(spark, as_if_large):
    fact_df = spark.range(30_000).select(
        F.when(F.col("id") < 10_000, 0).otherwise(F.col("id")).alias("key"), "id"
    )
    dimension_df = spark.range(30_000).groupBy(F.col("id").alias("key")).count()
    with settings(
        spark,
        {"spark.sql.shuffle.partitions": "8", "spark.sql.adaptive.enabled": "false"},
    ):
        partition_sizes = row_multiset(
            skew_aware_join(fact_df, dimension_df, "key").select(F.spark_partition_id())
        ).values()
    assert sum(partition_sizes) == 30_000
    assert max(partition_sizes) < 10_000


@pytest.mark.parametrize(
    ("threshold", "broadcast"), [("1m", True), ("10", False), ("-1", False)]
)
def test_skew_aware_join_broadcasts_only_below_threshold(
    spark, many, one, threshold, broadcast
):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": threshold}):
        assert (
            "Broadcast" in get_query_plan(skew_aware_join(many, one, "key"))
        ) == broadcast


@pytest.mark.parametrize("wanted", [[1, 1, 4, 9, None], [None], []])
def test_filter_by_ids_has_semi_join_semantics(spark, many, either_size, wanted):
    filtered_df = filter_by_ids(many, create_df(spark, "key bigint", zip(wanted)))
    assert row_multiset(filtered_df) == row_multiset(
        row for row in FACT_ROWS if row[0] is not None and row[0] in wanted
    )


@pytest.mark.parametrize(("ids", "broadcast"), [(3, True), (2, False)])
def test_filter_by_ids_broadcasts_only_when_ids_fit_threshold(
    spark, many, one, ids, broadcast
):
    conf = {
        "spark.tillhouse.skew.minBytes": "0",
        "spark.sql.autoBroadcastJoinThreshold": f"{ids * BYTES_PER_ID}b",
    }
    with settings(spark, conf):
        filtered_df = filter_by_ids(materialize(many), materialize(one.select("key")))
        assert ("Broadcast" in get_query_plan(filtered_df)) == broadcast
        assert filtered_df.count() == 52


def test_repartition_is_skipped_for_skewed_keys(many, one, as_if_large):
    assert "Exchange" in get_query_plan(repartition_unless_skewed(one, "key"))
    assert "Exchange" not in get_query_plan(repartition_unless_skewed(many, "key"))
