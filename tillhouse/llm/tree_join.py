"""Distributed set similarity join using prefix filtering and prefix trees.

A set is a list of weighted *runs* of n-grams in a global order. Similar sets share a run in their prefixes, so each
set is replicated to the *anchor* (join key) of every run in its prefix, and a pair is assigned to the anchor of its
first common run. The sets of a skewed anchor are hash-partitioned into blocks, and each pair of blocks forms a *tile*,
processed with one prefix tree. Each block is packed into one bit per set and run before it is replicated to its tiles.

Counting links requires every tile. Finding connected components can skip pairs already known to be connected.
"""

from collections.abc import Iterator, Sequence
from fractions import Fraction
from itertools import accumulate, groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tillhouse.llm.batches import Batches
from tillhouse.llm.prefix_tree import Member, PrefixTree
from tillhouse.operators.graphs import connected_components
from tillhouse.operators.joins import skew_aware_join
from tillhouse.operators.skew import get_shuffle_partitions
from tillhouse.storage.scratch import Workspace

# Target block size, measured as sets times total n-grams, which bounds the number of bits in a prefix tree.
BLOCK_BITS = 1 << 27
# Maximum ring size at which every pair of blocks is adjacent.
COMPLETE_RING = 3
RUN_DTYPE = np.dtype(
    [("holders", "<i8"), ("anchor", "<i8"), ("which", "<i8"), ("weight", "<i8")]
)
PACKED_SET_TYPE = pa.struct(
    {
        "node": pa.int64(),
        "documents": pa.int64(),
        "size": pa.int64(),
        "holds": pa.binary(),
    }
)
PACKED_BLOCK_SCHEMA = pa.schema(
    {
        "anchor": pa.int64(),
        "meets": pa.int64(),
        "block": pa.int64(),
        "runs": pa.binary(),
        "sets": pa.list_(PACKED_SET_TYPE),
    }
)


def meets_threshold(overlap: Column, total: Column, threshold: Fraction) -> Column:
    return overlap * threshold.denominator >= total * threshold.numerator


def spanning_forests(
    sets: DataFrame, threshold: Fraction, block_bits: int, work: Workspace
) -> DataFrame:
    """Run a similarity self-join on `sets` without materializing the matching pairs.

    The input has columns `node`, `documents`, `size`, `runs` and `shared` (the total run weight). The output has one
    row per tile and matched `node`, with its component `root` in that tile and its `linked` document count.
    """
    return _join_blocks(
        _assign_blocks(
            _explode_by_anchor(sets, threshold), F.lit(False), block_bits, work
        )[0],
        _all_blocks(),
        threshold,
    )


def connecting_forests(
    sets: DataFrame, threshold: Fraction, block_bits: int, work: Workspace
) -> DataFrame:
    """Compute the same components as `spanning_forests` from fewer tiles, so `linked` is not an exact link count.

    The first pass joins each block only to itself and its neighbours in a ring, which connects most of a cluster of
    near-duplicates. The second pass compares the sets outside each skewed anchor's largest component with all of that
    anchor's sets. The cost therefore scales with cluster size times the number of outliers, rather than quadratically.
    """
    exploded_df = _explode_by_anchor(sets, threshold)
    assigned_df, block_counts_df = _assign_blocks(
        exploded_df, F.lit(False), block_bits, work
    )
    neighbours = F.array_distinct(
        F.array(*(F.pmod(F.col("block") + offset, "meets") for offset in (-1, 0, 1)))
    )
    ring_df = _join_blocks(assigned_df, neighbours, threshold)
    skewed_anchors_df = block_counts_df.where(
        F.col("loose_blocks") > COMPLETE_RING
    ).select("anchor")
    if skewed_anchors_df.isEmpty():
        return ring_df
    ring_df = work.store(ring_df)
    components_df = connected_components(
        ring_df.select("node", "root")
    ).withColumnRenamed("member", "node")
    labelled_df = _explode_by_anchor(
        sets.join(components_df, "node", "left").withColumn(
            "root", F.coalesce("root", "node")
        ),
        threshold,
    )
    skewed_df = work.store(
        skew_aware_join(
            labelled_df, skewed_anchors_df, "anchor", skewed_like=exploded_df
        )
    )
    largest_roots_df = (
        skewed_df.groupBy("anchor", "root")
        .count()
        .groupBy("anchor")
        .agg(F.max(F.struct("count", "root"))["root"])
    )
    with_largest_df = skew_aware_join(
        skewed_df, work.store(largest_roots_df.toDF("anchor", "largest")), "anchor"
    )
    assigned_df, _ = _assign_blocks(
        with_largest_df, F.col("root") == F.col("largest"), block_bits, work
    )
    return ring_df.union(_join_blocks(assigned_df, _all_blocks(), threshold))


def _all_blocks() -> Column:
    return F.sequence(F.lit(0).cast("long"), F.col("meets") - 1)


def _join_blocks(
    assigned_df: DataFrame, partner_blocks: Column, threshold: Fraction
) -> DataFrame:
    """Join each block to its `partner_blocks` and return a spanning forest per tile. The pairing must be symmetric."""
    pairs_df = _pack_blocks(assigned_df).withColumn("other", F.explode(partner_blocks))
    tiles_df = pairs_df.withColumns(
        {"low": F.least("block", "other"), "high": F.greatest("block", "other")}
    )

    def join_partition(batches: Batches) -> Batches:
        rows = (
            row
            for batch in batches
            for idx in range(len(batch))
            for row in batch.slice(idx, 1).to_pylist()
        )
        for _, tile in groupby(rows, itemgetter("anchor", "low", "high")):
            if forest := _join_tile(list(tile), threshold):
                yield pa.RecordBatch.from_pylist(forest)

    return _repartition_by_key(tiles_df, "anchor", "low", "high").mapInArrow(
        join_partition, "node long, root long, linked long"
    )


def _repartition_by_key(df: DataFrame, *key: str) -> DataFrame:
    """Repartition and sort by `key`. An explicit count stops AQE from coalescing small but compute-heavy partitions."""
    return df.repartition(get_shuffle_partitions(df), *key).sortWithinPartitions(*key)


def _explode_by_anchor(sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Explode each set into one row per distinct `anchor` in its prefix."""

    def count_prefix_runs(acc: Column, run: Column) -> Column:
        # A run is in the prefix if the remaining weight, including its own, meets the overlap threshold.
        in_prefix = meets_threshold(acc["left"], F.col("size"), threshold).cast("int")
        return F.struct(
            (acc["left"] - run["weight"]).alias("left"),
            (acc["runs"] + in_prefix).alias("runs"),
        )

    prefix_length = F.aggregate(
        "runs",
        F.struct(F.col("shared").alias("left"), F.lit(0).alias("runs")),
        count_prefix_runs,
    )["runs"]
    return sets.withColumn(
        "anchor", F.explode(F.array_distinct(F.slice("runs.anchor", 1, prefix_length)))
    )


def _assign_blocks(
    exploded_df: DataFrame, is_connected: Column, block_bits: int, work: Workspace
) -> tuple[DataFrame, DataFrame]:
    """Return the sets that have join candidates, each assigned to a `block`, and the block counts per anchor.

    A block can be paired with the first `meets` blocks of its anchor. Sets where `is_connected` is true need not be
    compared with each other, so their blocks are numbered last and paired only with blocks of unconnected sets.
    """

    def count_blocks(condition: Column) -> Column:
        total_weight = F.sum(F.when(condition, F.col("shared")).otherwise(0))
        return F.ceil(F.sqrt(F.count_if(condition) * (total_weight / block_bits)))

    aggs = (
        F.count("*").alias("sets"),
        count_blocks(~is_connected).alias("loose_blocks"),
        count_blocks(is_connected).alias("settled_blocks"),
    )
    block_counts_df = work.store(
        exploded_df.groupBy("anchor").agg(*aggs).where("sets > 1 AND loose_blocks > 0")
    )
    n_unconnected = F.col("loose_blocks")
    n_connected = F.col("settled_blocks")
    node_hash = F.hash("node")
    block = (
        F.when(is_connected, n_unconnected + F.pmod(node_hash, n_connected))
        .otherwise(F.pmod(node_hash, n_unconnected))
        .alias("block")
    )
    n_partners = (
        F.when(is_connected, n_unconnected)
        .otherwise(n_unconnected + n_connected)
        .alias("meets")
    )
    joined_df = skew_aware_join(exploded_df, block_counts_df, "anchor")
    return (
        joined_df.select(
            "anchor", n_partners, block, "node", "documents", "size", "runs"
        ),
        block_counts_df,
    )


def _pack_blocks(assigned_df: DataFrame) -> DataFrame:
    """Pack each block into one row of its distinct `runs` and its `sets`, each with a run membership bitmap (`holds`)."""

    def iter_rows(batches: Batches) -> Iterator[dict]:
        for batch in batches:
            records = np.rec.fromarrays(
                [values.to_numpy() for values in batch["runs"].values.flatten()],
                RUN_DTYPE,
            )
            runs = records.view(np.ndarray)
            bounds = pairwise(batch["runs"].offsets.to_pylist())
            for row, (start, end) in zip(
                batch.drop_columns("runs").to_pylist(), bounds, strict=True
            ):
                yield row | {"runs": runs[start:end]}

    def pack_partition(batches: Batches) -> Batches:
        for block_key, rows in groupby(
            iter_rows(batches), itemgetter("anchor", "meets", "block")
        ):
            run_to_index, sets = {}, []
            for row in rows:
                run_indices = [
                    run_to_index.setdefault(run, len(run_to_index))
                    for run in row["runs"].tolist()
                ]
                bitmap = np.packbits(np.bincount(run_indices).astype(bool)).tobytes()
                sets.append(
                    {
                        "node": row["node"],
                        "documents": row["documents"],
                        "size": row["size"],
                        "holds": bitmap,
                    }
                )
            runs = np.array(list(run_to_index), RUN_DTYPE).tobytes()
            yield pa.record_batch(
                [[value] for value in (*block_key, runs, sets)],
                schema=PACKED_BLOCK_SCHEMA,
            )

    return _repartition_by_key(assigned_df, "anchor", "block").mapInArrow(
        pack_partition, from_arrow_schema(PACKED_BLOCK_SCHEMA)
    )


def _join_tile(blocks: Sequence[dict], threshold: Fraction) -> list[dict]:
    """Build a prefix tree from one block and probe it with the other, or self-join a single-block tile."""
    if len(blocks) == 1 and blocks[0]["low"] != blocks[0]["high"]:
        return []
    block_runs = [np.frombuffer(block["runs"], RUN_DTYPE).tolist() for block in blocks]
    run_to_index = {
        run: idx for idx, run in enumerate(sorted(set().union(*block_runs)))
    }
    sorted_runs = np.array(list(run_to_index), RUN_DTYPE)

    def to_bitset(run_mask: np.ndarray) -> int:
        return int.from_bytes(
            np.packbits(
                np.repeat(run_mask, sorted_runs["weight"]), bitorder="little"
            ).tobytes(),
            "little",
        )

    def unpack_members(block: dict, runs: list[tuple]) -> Iterator[Member]:
        run_mask = np.zeros(len(sorted_runs), bool)
        run_indices = np.array([run_to_index[run] for run in runs])
        for packed_set in block["sets"]:
            run_mask[run_indices] = np.unpackbits(
                np.frombuffer(packed_set["holds"], np.uint8), count=len(runs)
            )
            yield Member(
                packed_set["node"],
                packed_set["documents"],
                packed_set["size"],
                to_bitset(run_mask),
            )

    build_side, *probes = map(list, map(unpack_members, blocks, block_runs))
    return _build_spanning_forest(
        PrefixTree(build_side),
        sum(probes, []),
        threshold,
        to_bitset(sorted_runs["anchor"] == blocks[0]["anchor"]),
    )


def _build_spanning_forest(
    tree: PrefixTree, probes: Sequence[Member], threshold: Fraction, anchor_mask: int
) -> list[dict]:
    """Link `probes` to matching tree members, or self-join if there are none. Each range of matches takes one update."""
    members = [*tree.members, *probes]
    n_indexed = len(tree.members)
    doc_prefix_sums = list(
        accumulate((member.documents for member in members), initial=0)
    )
    # Difference arrays: their prefix sums give each member's linked document count and whether it connects to the next.
    link_deltas = [0] * (len(members) + 1)
    chain_deltas = [0] * len(members)
    parents = list(range(len(members)))

    def find_root(idx: int) -> int:
        while parents[idx] != idx:
            parents[idx] = parents[parents[idx]]
            idx = parents[idx]
        return idx

    for idx in range(n_indexed if probes else 0, len(members)):
        probe, matched_docs = members[idx], 0
        for match_range in tree.partners(
            probe, threshold, anchor_mask, before=min(idx, n_indexed)
        ):
            matched_docs += (
                doc_prefix_sums[match_range.stop] - doc_prefix_sums[match_range.start]
            )
            link_deltas[match_range.start] += probe.documents
            link_deltas[match_range.stop] -= probe.documents
            chain_deltas[match_range.start] += 1
            chain_deltas[match_range.stop - 1] -= 1
            parents[find_root(match_range.start)] = idx
        link_deltas[idx] += matched_docs
        link_deltas[idx + 1] -= matched_docs
    for idx, open_ranges in enumerate(accumulate(chain_deltas)):
        if open_ranges:
            parents[find_root(idx)] = find_root(idx + 1)
    link_counts = sorted(
        (members[i].node, i, n) for i, n in enumerate(accumulate(link_deltas)) if n
    )
    min_node_by_root = {}
    return [
        {
            "node": node,
            "root": min_node_by_root.setdefault(find_root(i), node),
            "linked": n,
        }
        for node, i, n in link_counts
    ]
