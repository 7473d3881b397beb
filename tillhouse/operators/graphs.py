"""Graph traversal to arbitrary depth, in a number of iterations logarithmic in that depth.

Each iteration is checkpointed to shared storage, which truncates the query plan and tolerates executor loss.
A checkpoint is deleted as soon as the next one has been written.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.joins import skew_aware_join
from tillhouse.storage.scratch import create_scratch_folder, materialize_in


def ancestor_chains(nodes: DataFrame) -> DataFrame:
    """Return each node's ancestor `chain`, starting with itself, and `state`, given a unique `id` and its `parent`.

    The state is 'rooted' if the chain ends at a node with no parent, 'orphaned' if it ends at a node whose parent
    is missing from the input, and 'loop' if it reaches a cycle. No node appears twice in a chain.
    """
    has_cycle = F.array_contains("chain", F.col("parent"))
    is_active = F.col("parent").isNotNull() & ~F.col("orphaned") & ~has_cycle
    initial = nodes.select(
        "id", F.array("id").alias("chain"), "parent", F.lit(False).alias("orphaned")
    )

    def extend_chains(df: DataFrame) -> DataFrame:
        """Double the length of each chain by appending its next ancestor's chain (pointer jumping)."""
        parents = df.select(
            F.col("id").alias("next"),
            F.struct("chain", "parent", "orphaned").alias("above"),
        )
        is_matched = F.col("above").isNotNull()
        return skew_aware_join(
            df.withColumn("next", F.when(is_active, F.col("parent"))),
            parents,
            "next",
            "left",
        ).select(
            "id",
            F.when(is_matched, F.array_union("chain", "above.chain"))
            .otherwise(F.col("chain"))
            .alias("chain"),
            F.when(is_matched, F.col("above.parent"))
            .otherwise(F.col("parent"))
            .alias("parent"),
            F.coalesce("above.orphaned", F.col("orphaned") | is_active).alias(
                "orphaned"
            ),
        )

    state = (
        F.when(has_cycle, "loop")
        .when(F.col("orphaned"), "orphaned")
        .otherwise("rooted")
    )
    return _iterate_until_converged(
        extend_chains, initial, unfinished=is_active
    ).select("id", "chain", state.alias("state"))


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each `member` of a two-column edge list to its `root`, the smallest id in its component. Roots get no row.

    Alternates the large-star and small-star operations from Kiveris et al., "Connected Components in MapReduce and
    Beyond" (2014). The edge count never grows, and no step collects a node's adjacency list.
    """
    ordered = edges.select(
        F.greatest(*edges.columns).alias("member"),
        F.least(*edges.columns).alias("root"),
    )
    initial = ordered.filter(F.col("member") != F.col("root")).withColumn(
        "moved", F.lit(True)
    )

    def contract_edges(df: DataFrame) -> DataFrame:
        return (
            _small_star(_large_star(df))
            .groupBy("member", "root")
            .agg(F.bool_or("moved").alias("moved"))
        )

    return _iterate_until_converged(
        contract_edges, initial, unfinished=F.col("moved")
    ).drop("moved")


def _iterate_until_converged(
    step: Callable[[DataFrame], DataFrame], df: DataFrame, unfinished: Column
) -> DataFrame:
    """Apply `step` repeatedly until no row matches the `unfinished` condition."""
    previous_folder = None
    while True:
        folder = create_scratch_folder(df.sparkSession, "pass")
        checkpoint, metrics = materialize_in(
            folder.path, df, unfinished=F.count_if(unfinished)
        )
        if previous_folder:
            previous_folder.remove()
        if not metrics["unfinished"]:
            return checkpoint
        previous_folder, df = folder, step(checkpoint)


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to its smallest neighbour."""
    min_neighbours = edges.groupBy("member").agg(F.min("root")).toDF("root", "smallest")
    return skew_aware_join(edges, min_neighbours, "root", "left").select(
        "member",
        F.coalesce("smallest", "root").alias("root"),
        F.col("smallest").isNotNull().alias("moved"),
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    min_neighbours = edges.groupBy("member").agg(F.min("root").alias("smallest"))
    root_changed = F.col("root") != F.col("smallest")
    return skew_aware_join(edges, min_neighbours, "member").select(
        F.when(root_changed, F.col("root")).otherwise(F.col("member")).alias("member"),
        F.col("smallest").alias("root"),
        (F.col("moved") | root_changed).alias("moved"),
    )
