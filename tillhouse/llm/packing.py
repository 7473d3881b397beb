"""Pack documents into training sequences using best-two-fit bin packing (Friesen and Langston, 1991).

Each sequence is filled greedily, largest piece first. Its smallest piece is then swapped for the best-fitting pair of
pending pieces if that leaves less unused space. Pieces are hash-partitioned into pools of bounded size, so every pool
has a similar length distribution and is packed by its own task.
"""

import math
from bisect import bisect_right, insort
from collections import defaultdict
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillhouse.llm.batches import Batches, map_text_batches
from tillhouse.llm.tokenizing import shared_encoder
from tillhouse.storage.scratch import materialize_measured

CAPACITY = 2048
# Each pool wastes half a sequence on average, which is negligible across its thousands of sequences.
POOL_PIECES = 8192
ID_DTYPE = np.dtype("<u4")


def split_into_pieces(
    docs: DataFrame,
    vocabulary_path: str,
    capacity: int = CAPACITY,
    eos_token_id: int = 0,
) -> DataFrame:
    """Tokenize each full text, append `eos_token_id`, and split it into pieces of at most `capacity` tokens.

    Only documents longer than `capacity` are split, into full-length pieces and a remainder. Returns `doc_id`,
    `piece` (zero-based), `start` (token offset in the document), `length`, and `ids` as little-endian 32-bit
    integers. Null or empty text yields one piece containing only the EOS token. Each row is treated as a separate
    document, even if its id is null or duplicated. Other columns are ignored.
    """

    def tokenize_and_split(batches: Batches) -> Batches:
        for batch in batches:
            token_ids, doc_offsets = shared_encoder(vocabulary_path).encode(
                batch["text"], eos_token_id
            )
            piece_counts = -(-np.diff(doc_offsets) // capacity)
            doc_indices = np.repeat(np.arange(len(batch)), piece_counts)
            piece_indices = (
                np.arange(len(doc_indices))
                - (np.cumsum(piece_counts) - piece_counts)[doc_indices]
            )
            piece_offsets = np.append(
                doc_offsets[doc_indices] + piece_indices * capacity, len(token_ids)
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(doc_indices),
                    "piece": piece_indices.astype(np.int32),
                    "start": piece_indices * capacity,
                    "length": np.diff(piece_offsets),
                    "ids": [
                        part.tobytes()
                        for part in np.split(
                            token_ids.astype(ID_DTYPE, copy=False), piece_offsets[1:-1]
                        )
                    ],
                }
            )

    texts = docs.select(F.col("doc_id").cast("long"), "text")
    return map_text_batches(
        texts,
        tokenize_and_split,
        "doc_id long, piece int, start long, length long, ids binary",
    )


def pack(
    pieces: DataFrame, capacity: int = CAPACITY, pool_pieces: int = POOL_PIECES
) -> DataFrame:
    """Add `sequence_id` and `offset` to rows that have a `length`, replacing any existing columns with those names.

    Lengths must be between 1 and `capacity`. Sequence ids are unique but not consecutive. Pieces of equal length are
    packed in input order. Each task handles about `pool_pieces` rows, regardless of skew in ids or lengths.
    """
    nested_df = pieces.drop("sequence_id", "offset").select(F.struct("*").alias("row"))
    indexed_df, metrics = materialize_measured(
        nested_df.withColumn("number", F.monotonically_increasing_id())
    )
    num_pools = max(1, math.ceil(metrics["rows"] / pool_pieces))

    def pack_pool(pool: pa.Table) -> pa.Table:
        row_ids = pool["number"].to_numpy()
        lengths = pool["length"].to_numpy()
        input_order = np.argsort(row_ids)
        sequence_ids, offsets = np.empty((2, len(pool)), np.int64)
        for bin_items in best_two_fit(lengths[input_order].tolist(), capacity):
            row_indices = input_order[bin_items]
            sequence_ids[row_indices] = row_ids[row_indices[0]]
            offsets[row_indices] = (
                np.cumsum(lengths[row_indices]) - lengths[row_indices]
            )
        return pa.table(
            {"row": pool["row"], "sequence_id": sequence_ids, "offset": offsets}
        )

    pooled_df = indexed_df.select(
        "*",
        "row.length",
        F.pmod(F.xxhash64("number"), num_pools).cast("int").alias("pool"),
    )
    schema = (
        StructType([indexed_df.schema["row"]])
        .add("sequence_id", "long")
        .add("offset", "long")
    )
    packed_df = (
        pooled_df.repartitionById(num_pools, "pool")
        .groupBy("pool")
        .applyInArrow(pack_pool, schema)
    )
    return packed_df.select("row.*", "sequence_id", "offset")


def build_sequences(packed_df: DataFrame) -> DataFrame:
    """Return one row per sequence with its token `ids`, plus each piece's `doc_ids` and `lengths` for attention masks."""
    pieces = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "length", "ids")))
    return packed_df.groupBy("sequence_id").agg(
        pieces["doc_id"].alias("doc_ids"),
        pieces["length"].alias("lengths"),
        F.aggregate(
            pieces["ids"], F.lit(b""), lambda acc, ids: F.concat(acc, ids)
        ).alias("ids"),
    )


def best_two_fit(lengths: Sequence[int], capacity: int) -> Iterator[list[int]]:
    """Yield the item indices for each bin.

    A bin's first item is never swapped out, since the largest items could otherwise be deferred indefinitely.
    """
    if not all(1 <= length <= capacity for length in lengths):
        raise ValueError(f"Every length must be from 1 to {capacity}.")
    pending = _PendingItems(lengths)
    while pending.lengths:
        bin_items, free_space = [], capacity
        while length := pending.longest_within(free_space):
            bin_items.append(pending.take(length))
            free_space -= length
        min_length = lengths[bin_items[-1]]
        if (
            free_space
            and len(bin_items) > 1
            and sum(pair := pending.best_pair_within(free_space + min_length))
            > min_length
        ):
            pending.put_back(bin_items.pop(), min_length)
            bin_items += map(pending.take, pair)
        yield bin_items


class _PendingItems:
    """Items not yet packed, indexed by length. Searches are at most linear in the number of distinct lengths."""

    def __init__(self, lengths: Sequence[int]):
        self._items = defaultdict(list)
        for item in reversed(range(len(lengths))):
            self._items[lengths[item]].append(item)
        self.lengths = sorted(self._items)

    def longest_within(self, free_space: int) -> int:
        index = bisect_right(self.lengths, free_space)
        return self.lengths[index - 1] if index else 0

    def best_pair_within(self, free_space: int) -> tuple[int, ...]:
        """Return the pair of lengths with the largest sum that fits, or an empty tuple if no pair fits."""
        best = ()
        low = 0
        high = bisect_right(self.lengths, free_space) - 1
        while low <= high and sum(best) < free_space:
            pair = self.lengths[high], self.lengths[low]
            if sum(pair) > free_space:
                high -= 1
                continue
            if sum(pair) > sum(best) and (low < high or len(self._items[pair[0]]) > 1):
                best = pair
            low += 1
        return best

    def take(self, length: int) -> int:
        if len(self._items[length]) == 1:
            del self.lengths[bisect_right(self.lengths, length) - 1]
        return self._items[length].pop()

    def put_back(self, item: int, length: int) -> None:
        if not self._items[length]:
            insort(self.lengths, length)
        self._items[length].append(item)
