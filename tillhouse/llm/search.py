"""Exact top-k inner-product search by block-max pruning (Mallia, Suel and Tonellotto, 2024).

A vector holds one integer weight per term. The index splits vectors, sorted by id, into blocks and stores each term's
maximum and minimum weight alongside the block's forward index. Weighting these by a query gives an upper bound on
every score in the block. A query scores blocks in descending order of bound and stops once a bound falls below its
kth score. Pruning is effective when neighbouring ids have similar or sparse vectors; on random data every block is
scored.

The index is a table of bounded-size segments. Each (segment, query batch) pair is processed by one task. A query keeps
its running top-k across that task's segments, so a high score in one segment prunes blocks in later ones.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.llm.batches import to_numpy_views, to_list_array
from tillhouse.operators.skew import get_shuffle_partitions
from tillhouse.storage.scratch import materialize_measured

BLOCK_ROWS = 16
# Maximum number of weights per segment or query batch, unless a single vector exceeds it.
SEGMENT_WEIGHTS = 1 << 20
BATCHES_PER_TASK = 8
# Each dtype represents integer sums below its limit exactly. Narrower dtypes are faster.
EXACT_TYPES = ((2**24, np.float32), (2**53, np.float64), (2**63, np.int64))


def quantize(
    vectors_df: DataFrame, id_column: str, vector_column: str, scale: int
) -> DataFrame:
    """Quantize vectors to rows of `id` and integer `weights`, computed as floor(scale * x).

    Other columns are ignored. Rows with a null id, a null vector, or a null or non-finite component are dropped.
    """

    def is_finite(x: Column) -> Column:
        return F.coalesce(F.abs(x.cast("double")) < math.inf, F.lit(False))

    valid_df = vectors_df.filter(
        F.col(id_column).isNotNull() & F.forall(vector_column, is_finite)
    )
    weights = F.transform(vector_column, lambda x: F.floor(x.cast("double") * scale))
    return valid_df.select(
        F.col(id_column).cast("long").alias("id"), weights.alias("weights")
    )


def build_index(vectors_df: DataFrame, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Index `vectors_df` (id, weights) without a shuffle, one row per segment. The result can be stored as Parquet."""

    def build_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, weights in _iter_padded_matrices(batches):
            starts = np.arange(0, len(ids), block_rows)
            extrema = {
                "maxima": np.maximum.reduceat(weights, starts),
                "minima": np.minimum.reduceat(weights, starts),
            }
            yield _pack_arrays(ids=ids, weights=weights, **extrema)

    schema = (
        "ids array<long>, weights array<long>, maxima array<long>, minima array<long>"
    )
    return (
        vectors_df.select("id", "weights")
        .mapInArrow(build_segments, schema)
        .withColumn("block_rows", F.lit(block_rows))
    )


def top_k(
    index_df: DataFrame, queries_df: DataFrame, k: int, skip_own_id: bool = True
) -> DataFrame:
    """Return up to `k` top hits for each query in `queries_df` (id, weights): `query_id`, `rank`, `id` and `score`.

    Ties go to the smaller id, and shorter vectors are treated as zero-padded. Duplicate indexed rows are ranked
    separately. Identical queries are deduplicated, and different queries with the same id share one ranking. A score
    that could overflow 64 bits raises an error.
    """

    def batch_queries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            _pack_arrays(query_ids=ids, query_weights=weights)
            for ids, weights in _iter_padded_matrices(batches)
        )

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        query_ids_by_batch, hits_by_batch = {}, {}
        for batch in batches:
            array_columns = (
                "query_ids",
                "query_weights",
                "ids",
                "weights",
                "maxima",
                "minima",
            )
            scalar_values = (
                batch[name].to_pylist() for name in ("query_batch", "block_rows")
            )
            tiles = zip(
                *scalar_values,
                *(to_numpy_views(batch[name]) for name in array_columns),
                strict=True
            )
            for (
                batch_id,
                block_rows,
                query_ids,
                query_weights,
                *segment_arrays,
            ) in tiles:
                if batch_id not in query_ids_by_batch:
                    query_ids_by_batch[batch_id], hits_by_batch[batch_id] = (
                        query_ids.copy(),
                        [NO_HITS] * len(query_ids),
                    )
                segment = Segment.unpacked(block_rows, *segment_arrays)
                queries = query_weights.reshape(len(query_ids), -1)
                excluded_ids = query_ids if skip_own_id else [None] * len(query_ids)
                hits_by_batch[batch_id] = _search_segment(
                    segment, queries, k, excluded_ids, hits_by_batch[batch_id]
                )
        return (
            _hits_to_batch(query_ids, hits_by_batch[batch_id])
            for batch_id, query_ids in query_ids_by_batch.items()
        )

    if k < 1:
        raise ValueError("Ask for at least one row per query.")
    distinct_df = queries_df.select("id", "weights").distinct()
    query_batches_df = distinct_df.mapInArrow(
        batch_queries, "query_ids array<long>, query_weights array<long>"
    )
    query_batches_df = query_batches_df.withColumn(
        "query_batch", F.monotonically_increasing_id()
    )
    hits_df = _build_tiles(index_df, query_batches_df).mapInArrow(
        search_partition, "query_id long, id long, score long"
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    )
    return hits_df.select("query_id", rank.alias("rank"), "id", "score").filter(
        F.col("rank") <= k
    )


class Hits(NamedTuple):
    """The running top-k results of one query, in descending order of score."""

    ids: np.ndarray
    scores: np.ndarray

    def beaten_by(self, ids: np.ndarray, scores: np.ndarray, k: int) -> np.ndarray:
        """Return a boolean mask of the candidates that would enter the top `k`."""
        if len(self.ids) < k:
            return np.ones(len(ids), bool)
        return (scores > self.scores[-1]) | (
            (scores == self.scores[-1]) & (ids < self.ids[-1])
        )

    def merged(self, ids: np.ndarray, scores: np.ndarray, k: int) -> "Hits":
        ids = np.concatenate([self.ids, ids])
        scores = np.concatenate([self.scores, scores])
        top_indices = np.lexsort((ids, -scores))[:k]
        return Hits(ids[top_indices], scores[top_indices])


NO_HITS = Hits(*np.empty((2, 0), np.int64))


@dataclass(frozen=True)
class Segment:
    """An index segment: one row of `weights` per vector in id order, and one row of `maxima` and `minima` per block."""

    block_rows: int
    ids: np.ndarray
    weights: np.ndarray
    maxima: np.ndarray
    minima: np.ndarray

    @classmethod
    def unpacked(
        cls, block_rows: int, ids: np.ndarray, weights: np.ndarray, *extrema: np.ndarray
    ) -> "Segment":
        num_blocks = math.ceil(len(ids) / block_rows)
        return cls(
            block_rows,
            ids,
            weights.reshape(len(ids), -1),
            *(array.reshape(num_blocks, -1) for array in extrema)
        )

    def narrowed(self, num_terms: int, dtype: type) -> "Segment":
        matrices = (
            matrix[:, :num_terms].astype(dtype)
            for matrix in (self.weights, self.maxima, self.minima)
        )
        return Segment(self.block_rows, self.ids, *matrices)

    def best(
        self, query: np.ndarray, k: int, excluded_id: int | None, hits: Hits = NO_HITS
    ) -> tuple[Hits, int]:
        """Return the top `k` across the previous `hits` and this segment, and the number of blocks scored.

        Blocks are scored in batches that double in size, so a long search needs few Python iterations.
        """
        bounds = (
            self.maxima @ np.maximum(query, 0) + self.minima @ np.minimum(query, 0)
        ).astype(np.int64)
        # No row can outrank its block's (upper bound, first id) pair, so most ties are also pruned without scoring.
        first_ids = self.ids[:: self.block_rows]
        candidates = np.flatnonzero(hits.beaten_by(first_ids, bounds, k))
        pending = candidates[np.argsort(-bounds[candidates], kind="stable")]
        num_scored = 0
        while len(pending):
            blocks = pending[: num_scored + 1]
            pending = pending[num_scored + 1 :]
            num_scored += len(blocks)
            rows = (
                blocks[:, None] * self.block_rows + np.arange(self.block_rows)
            ).ravel()
            rows = rows[rows < len(self.ids)]
            ids = self.ids[rows]
            scores = (self.weights.take(rows, axis=0) @ query).astype(np.int64)
            is_hit = hits.beaten_by(ids, scores, k)
            if excluded_id is not None:
                is_hit &= ids != excluded_id
            if is_hit.any():
                hits = hits.merged(ids[is_hit], scores[is_hit], k)
                pending = pending[
                    hits.beaten_by(first_ids[pending], bounds[pending], k)
                ]
        return hits, num_scored


def _search_segment(
    segment: Segment,
    queries: np.ndarray,
    k: int,
    excluded_ids: Sequence[int | None],
    query_hits: Sequence[Hits],
) -> list[Hits]:
    num_terms = min(segment.weights.shape[1], queries.shape[1])
    max_abs_weights = np.abs(
        np.vstack([segment.maxima, segment.minima])[:, :num_terms].astype(float)
    ).max(axis=0)
    score_bound = (np.abs(queries[:, :num_terms].astype(float)) @ max_abs_weights).max()
    dtype = next(
        (exact_type for limit, exact_type in EXACT_TYPES if score_bound < limit), None
    )
    if dtype is None:
        raise OverflowError("Scores may exceed 64 bits; quantize with a smaller scale.")
    segment = segment.narrowed(num_terms, dtype)
    search_args = zip(
        queries[:, :num_terms].astype(dtype), excluded_ids, query_hits, strict=True
    )
    return [
        segment.best(query, k, excluded_id, hits)[0]
        for query, excluded_id, hits in search_args
    ]


def _hits_to_batch(query_ids: np.ndarray, query_hits: Sequence[Hits]) -> pa.RecordBatch:
    ids, scores = zip(*query_hits, strict=True)
    hit_query_ids = np.repeat(query_ids, list(map(len, ids)))
    return pa.record_batch(
        {
            "query_id": hit_query_ids,
            "id": np.concatenate(ids),
            "score": np.concatenate(scores),
        }
    )


def _build_tiles(segments_df: DataFrame, query_batches_df: DataFrame) -> DataFrame:
    """Cross join segments with query batches on a grid of tasks, replicating each side along only one axis.

    Each task buffers a few query batches and streams its segments.
    """
    (segments_df, segment_stats), (query_batches_df, query_stats) = map(
        materialize_measured, (segments_df, query_batches_df)
    )
    num_tasks = get_shuffle_partitions(segments_df)
    grid_cols = max(
        1,
        min(query_stats["rows"], math.isqrt(num_tasks)),
        math.ceil(query_stats["rows"] / BATCHES_PER_TASK),
    )
    grid_rows = max(1, min(segment_stats["rows"], math.ceil(num_tasks / grid_cols)))

    def replicate(
        df: DataFrame, first_cell: Column, step: int, num_copies: int
    ) -> DataFrame:
        cells = F.sequence(
            first_cell, first_cell + (num_copies - 1) * step, F.lit(step)
        )
        return df.withColumn("cell", F.explode(cells)).repartitionById(
            grid_rows * grid_cols, "cell"
        )

    tiled_segments_df = replicate(
        segments_df, F.pmod(F.hash("ids"), grid_rows) * grid_cols, 1, grid_cols
    )
    tiled_queries_df = replicate(
        query_batches_df, F.pmod(F.hash("query_ids"), grid_cols), grid_cols, grid_rows
    )
    return tiled_segments_df.join(tiled_queries_df.hint("merge"), "cell")


def _iter_padded_matrices(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield chunks of sorted ids with their vectors zero-padded to the same length."""
    for batch in filter(len, batches):
        sorted_batch = batch.sort_by("id")
        chunk_size = max(
            1,
            SEGMENT_WEIGHTS
            // max(1, int(sorted_batch["weights"].value_lengths().to_numpy().max())),
        )
        for start in range(0, len(sorted_batch), chunk_size):
            chunk = sorted_batch[start : start + chunk_size]
            lengths = chunk["weights"].value_lengths().to_numpy()
            weights = np.zeros((len(chunk), lengths.max()), np.int64)
            weights[np.arange(lengths.max()) < lengths[:, None]] = (
                chunk["weights"].flatten().to_numpy()
            )
            yield chunk["id"].to_numpy(), weights


def _pack_arrays(**arrays: np.ndarray) -> pa.RecordBatch:
    return pa.record_batch(
        {name: to_list_array([array.ravel()]) for name, array in arrays.items()}
    )
