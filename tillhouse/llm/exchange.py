"""Exchange clustering (Kneser and Ney, 1993) for the class bigram model of Brown et al. (1992).

Each unit, usually a word, is reassigned to the class that maximizes the corpus likelihood. As in Uszkoreit and
Brants (2008), tasks evaluate their units in parallel against the previous round's counts, and only part of the
vocabulary may move in each round so that moves do not cancel out. Unit 0 is the end-of-text token and the only
member of class 0.

Bigram counts are partitioned into *blocks* by unit id modulo the block count, which grows with the corpus. Only the
class labels are broadcast, at one byte per unit for up to 256 classes.
"""

import logging
import math
from collections.abc import Sequence
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.batches import Batches, to_list_array
from tillhouse.storage.scratch import Workspace

log = logging.getLogger(__name__)

ROUNDS_PER_SWEEP = 2
BLOCK_TOKENS = 1 << 20
BLOCK_UNITS = 1 << 15
# Number of units evaluated at once, chosen to keep their working arrays in the CPU cache.
UNIT_BATCH_SIZE = 32
SIDES = ("before", "after")
# Each side is a packed `NEIGHBOUR_DTYPE` array: a unit and its neighbour encoded as a 64-bit `pair`, plus a count.
NEIGHBOURS_SCHEMA = "block int, before binary, after binary"
NEIGHBOUR_DTYPE = np.dtype([("pair", "<i8"), ("count", "<i8")])


def block_count(tokens: int, units: int) -> int:
    """Return the block count, a multiple of `ROUNDS_PER_SWEEP` so that a block's units move in the same round."""
    return ROUNDS_PER_SWEEP * math.ceil(
        max(tokens / BLOCK_TOKENS, units / BLOCK_UNITS) / ROUNDS_PER_SWEEP
    )


def count_neighbours(
    left: np.ndarray, right: np.ndarray, n_blocks: int
) -> pa.RecordBatch:
    """Aggregate a batch of unit bigrams into partial counts matching `NEIGHBOURS_SCHEMA`."""
    packed = {}
    for side, units, neighbours in zip(
        SIDES, (right, left), (left, right), strict=True
    ):
        pairs, counts = np.unique(
            units.astype(np.int64) << 32 | neighbours, return_counts=True
        )
        block_ids = ((pairs >> 32) % n_blocks).astype(np.min_scalar_type(n_blocks))
        order = np.argsort(block_ids, kind="stable")
        block_ids = block_ids[order]
        records = np.column_stack([pairs[order], counts[order]])
        for start, end in pairwise([*_run_starts(block_ids), len(order)]):
            block = int(block_ids[start])
            packed.setdefault(block, dict.fromkeys(SIDES, b""))[side] = records[
                start:end
            ].tobytes()
    sides = {
        side: pa.array([row[side] for row in packed.values()], pa.binary())
        for side in SIDES
    }
    return pa.record_batch({"block": pa.array(list(packed), pa.int32())} | sides)


def cluster(
    counts_df: DataFrame,
    n_blocks: int,
    units: int,
    seed_units: Sequence[int],
    classes: int,
    sweeps: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Cluster the units and return their class labels and the class bigram count matrix.

    `counts_df` matches `NEIGHBOURS_SCHEMA` and may have any number of rows per block. The `seed_units`, ordered by
    descending count, start in their own classes, and all other units start in the last class. Each unit can move
    once per sweep. The assignment with the highest likelihood across all rounds is returned.
    """
    if classes < 2:
        raise ValueError(
            "At least two classes are needed: one for the end of a text and one for words."
        )
    labels = np.full(units, classes - 1, np.min_scalar_type(classes - 1))
    labels[[0, *seed_units]] = np.minimum(np.arange(len(seed_units) + 1), classes - 1)
    sc = counts_df.sparkSession.sparkContext
    with Workspace(counts_df.sparkSession, "exchange") as workspace:
        blocks_df = workspace.store(_merge_block_counts(counts_df, n_blocks)).coalesce(
            sc.defaultParallelism
        )
        labels_bc = sc.broadcast(labels)
        pairs = _count_class_bigrams(blocks_df, labels_bc, classes)
        best, unchanged_rounds = (labels, pairs), 0
        for round_idx in range(sweeps * ROUNDS_PER_SWEEP):
            new_labels = _reassign_classes(
                blocks_df.filter(
                    F.col("block") % ROUNDS_PER_SWEEP == round_idx % ROUNDS_PER_SWEEP
                ),
                n_blocks,
                labels_bc,
                pairs,
            )
            n_moves = np.count_nonzero(new_labels != labels)
            log.info("Exchange turn %d moved %d units", round_idx + 1, n_moves)
            unchanged_rounds = 0 if n_moves else unchanged_rounds + 1
            if unchanged_rounds == ROUNDS_PER_SWEEP:
                break
            labels_bc.destroy()
            labels, labels_bc = new_labels, sc.broadcast(new_labels)
            pairs = _count_class_bigrams(blocks_df, labels_bc, classes)
            best = max(
                best, (labels, pairs), key=lambda state: log_likelihood(state[1])
            )
        labels_bc.destroy()
    return best


def log_likelihood(pairs: np.ndarray) -> float:
    """Return the class-dependent term of the corpus log likelihood."""
    return _xlogx(pairs).sum() - 2 * _xlogx(pairs.sum(axis=1)).sum()


def best_class(
    pairs: np.ndarray,
    labels: np.ndarray,
    before: np.ndarray,
    after: np.ndarray,
    self_loops: np.ndarray,
) -> np.ndarray:
    """Return the maximum-likelihood class for one or more units, keeping the current label if the gain is negligible.

    `before` and `after` count each unit's neighbours by class, excluding `self_loops`, the times it follows itself.
    """
    (labels, self_loops), (before, after) = np.atleast_1d(
        labels, self_loops
    ), np.atleast_2d(before, after)
    count = after.sum(axis=1) + self_loops
    is_current = labels[:, None] == np.arange(len(pairs))
    diag_delta = before + after + self_loops[:, None]
    sizes = pairs.sum(axis=1) - is_current * count[:, None]
    diag = np.diag(pairs) - is_current * diag_delta
    gains = _cross_class_gains(pairs.T, labels, after, before) + _cross_class_gains(
        pairs, labels, before, after
    )
    gains += (
        _xlogx(diag + diag_delta)
        - _xlogx(diag)
        - 2 * (_xlogx(sizes + count[:, None]) - _xlogx(sizes))
    )
    best = 1 + np.argmax(gains[:, 1:], axis=1)
    return np.where(
        gains[np.arange(len(labels)), best] - gains[is_current] > 1e-6 * count,
        best,
        labels,
    )


def _cross_class_gains(
    pairs: np.ndarray, labels: np.ndarray, side: np.ndarray, opposite: np.ndarray
) -> np.ndarray:
    """Return one `side`'s off-diagonal likelihood gain per unit and class. `pairs` has a row per neighbour class."""
    units, classes = np.nonzero(side)
    indices = np.arange(len(units))
    counts = side[units, classes]
    base_counts = pairs[classes]
    is_same_class = classes == labels[units]
    base_counts[indices, labels[units]] -= counts
    base_counts[is_same_class] -= opposite[units[is_same_class]]
    deltas = _xlogx(base_counts + counts[:, None]) - _xlogx(base_counts)
    deltas[indices, classes] = 0
    gains = np.zeros(side.shape)
    starts = _run_starts(units)
    gains[units[starts]] = np.add.reduceat(deltas, starts)
    return gains


def _xlogx(counts: np.ndarray) -> np.ndarray:
    return counts * np.log(np.maximum(counts, 1))


def _run_starts(values: np.ndarray) -> np.ndarray:
    return np.flatnonzero(np.append(len(values) > 0, values[1:] != values[:-1]))


def _unpack_neighbours(
    side: pa.BinaryScalar,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Unpack one side of a block into arrays of units, neighbours and counts."""
    records = np.frombuffer(side.as_buffer(), NEIGHBOUR_DTYPE)
    return records["pair"] >> 32, records["pair"] & 0xFFFFFFFF, records["count"]


def _sum_packed_counts(packed: bytes) -> bytes:
    records = np.frombuffer(packed, NEIGHBOUR_DTYPE)
    order = np.argsort(records["pair"])
    pairs = records["pair"][order]
    starts = _run_starts(pairs)
    return np.column_stack(
        [pairs[starts], np.add.reduceat(records["count"][order], starts)]
    ).tobytes()


def _merge_block_counts(counts_df: DataFrame, n_blocks: int) -> DataFrame:
    """Merge counts into one row per block, compacting periodically so memory depends only on its distinct bigrams."""

    def merge(batches: Batches) -> Batches:
        for block, rows in groupby(
            (row for batch in batches for row in batch.to_pylist()),
            lambda row: row["block"],
        ):
            buffers, compacted_sizes = {
                side: bytearray() for side in SIDES
            }, dict.fromkeys(SIDES, 0)
            for row in rows:
                for side, buffer in buffers.items():
                    buffer += row[side]
                    if (
                        len(buffer)
                        > 2 * compacted_sizes[side]
                        + BLOCK_TOKENS * NEIGHBOUR_DTYPE.itemsize
                    ):
                        buffer[:] = _sum_packed_counts(buffer)
                        compacted_sizes[side] = len(buffer)
            sides = {
                side: [_sum_packed_counts(buffer)] for side, buffer in buffers.items()
            }
            yield pa.record_batch({"block": pa.array([block], pa.int32())} | sides)

    return (
        counts_df.repartitionById(n_blocks, "block")
        .sortWithinPartitions("block")
        .mapInArrow(merge, NEIGHBOURS_SCHEMA)
    )


def _count_class_bigrams(
    blocks_df: DataFrame, labels_bc: Broadcast, classes: int
) -> np.ndarray:
    def count_partition(batches: Batches) -> Batches:
        labels = labels_bc.value
        pairs = np.zeros(classes * classes)
        for batch in batches:
            for units, neighbours, counts in map(_unpack_neighbours, batch["after"]):
                pairs += np.bincount(
                    labels[units].astype(np.int64) * classes + labels[neighbours],
                    counts,
                    len(pairs),
                )
        yield pa.record_batch({"pairs": to_list_array([pairs])})

    partial_counts = (
        blocks_df.select("after")
        .mapInArrow(count_partition, "pairs array<double>")
        .collect()
    )
    return sum(
        (np.array(row.pairs) for row in partial_counts), np.zeros(classes * classes)
    ).reshape(classes, classes)


def _count_context_classes(
    side: pa.BinaryScalar, n_blocks: int, labels: np.ndarray, classes: int
) -> tuple[np.ndarray, np.ndarray]:
    """Count each unit's neighbours by class for one side of a block, returning self-loop counts separately."""
    units, neighbours, counts = _unpack_neighbours(side)
    positions = units // n_blocks
    size = math.ceil(len(labels) / n_blocks)
    is_self_loop = units == neighbours
    by_class = np.bincount(
        positions * classes + labels[neighbours],
        np.where(is_self_loop, 0, counts),
        size * classes,
    )
    return by_class.reshape(size, classes), np.bincount(
        positions[is_self_loop], counts[is_self_loop], size
    )


def _reassign_classes(
    blocks_df: DataFrame, n_blocks: int, labels_bc: Broadcast, pairs: np.ndarray
) -> np.ndarray:
    def reassign_partition(batches: Batches) -> Batches:
        labels = labels_bc.value
        for batch in batches:
            for block, *sides in zip(
                batch["block"].to_pylist(),
                *(batch[side] for side in SIDES),
                strict=True
            ):
                (before, _), (after, self_loops) = (
                    _count_context_classes(side, n_blocks, labels, len(pairs))
                    for side in sides
                )
                block_labels = labels[block::n_blocks].copy()
                movable = np.flatnonzero(block_labels)
                for idx in np.split(
                    movable, range(UNIT_BATCH_SIZE, len(movable), UNIT_BATCH_SIZE)
                ):
                    block_labels[idx] = best_class(
                        pairs,
                        block_labels[idx],
                        before[idx],
                        after[idx],
                        self_loops[idx],
                    )
                yield pa.record_batch(
                    {"block": [block], "chosen": [block_labels.tobytes()]}
                )

    new_labels = labels_bc.value.copy()
    for block, packed_labels in blocks_df.mapInArrow(
        reassign_partition, "block long, chosen binary"
    ).collect():
        new_labels[block::n_blocks] = np.frombuffer(packed_labels, new_labels.dtype)
    return new_labels
