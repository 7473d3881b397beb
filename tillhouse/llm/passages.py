"""Deduplicate passages across a corpus using content-defined chunking, keeping the first occurrence.

A *window* is a run of consecutive words of the minimum passage length. Each text is split into chunks of about seven
words. Chunk boundaries depend only on nearby text, so all copies of a window share its interior chunks, and a unique
chunk rules out the windows around it. The remaining windows are *candidates* and are compared by hash across all
texts. Both steps are aggregations, so partial aggregation reduces frequent hashes before the shuffle.
"""

import re
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from tillhouse.llm import chunking
from tillhouse.llm.batches import (
    Batches,
    to_numpy_views,
    to_list_array,
    map_text_batches,
)
from tillhouse.llm.documents import (
    WORD,
    id_sort_key,
    to_keyed_rows,
    hint_shuffle_hash,
    row_key,
)
from tillhouse.operators.joins import skew_aware_join
from tillhouse.storage.scratch import Workspace, materialize

MIN_WORDS = 50
SPAN_TYPE = pa.struct({"first_word": pa.int32(), "words": pa.int32()})
DEDUPLICATED_TEXT_TYPE = pa.struct(
    {"text": pa.string(), "removed": pa.list_(SPAN_TYPE)}
)


def remove_duplicate_passages(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """Remove passages that occur earlier in the corpus from `text`, keeping all rows and columns of `docs`.

    A word is removed if it is part of a run of `min_words` words that occurs earlier, ignoring whitespace
    differences; a passage is a contiguous span of such words. Occurrences are ordered by document id (nulls last),
    then by position in the text. Rows with the same id and text count as one document and get the same result. Text
    without duplicate passages, including null, is unchanged, and a fully duplicated text becomes empty.

    Adds or replaces the `removed` column, which lists each removed passage's `first_word` (zero-based) and its
    length in `words`.
    """
    texts = docs.select(row_key(), "text").where(F.col("text").isNotNull())
    with Workspace(docs.sparkSession, "passages") as workspace:
        with Workspace(docs.sparkSession, "chunks") as chunk_workspace:
            candidates = workspace.store(
                _find_candidate_windows(
                    chunk_workspace.store(_chunk_texts(texts, min_words)),
                    chunk_workspace,
                )
            )
        candidate_texts = workspace.store(
            texts.join(hint_shuffle_hash(candidates), "key")
        )
        duplicate_spans = materialize(
            _find_duplicate_spans(
                candidates,
                _find_first_occurrences(candidate_texts, min_words),
                min_words,
            )
        )

    @F.arrow_udf(from_arrow_type(DEDUPLICATED_TEXT_TYPE))
    def remove_spans_udf(contents: pa.Array, passages: pa.Array) -> pa.Array:
        rows = (
            (text.as_py(), boundaries.as_py())
            for text, boundaries in zip(contents, passages, strict=True)
        )
        return pa.array(
            [
                boundaries and _remove_spans(text, boundaries)
                for text, boundaries in rows
            ],
            DEDUPLICATED_TEXT_TYPE,
        )

    affected_text = F.when(
        F.col("passages").isNotNull(), F.col("row.text").cast("binary")
    )
    joined_df = to_keyed_rows(docs.drop("removed")).join(
        hint_shuffle_hash(duplicate_spans), "key", "left"
    )
    # Mark the UDF nondeterministic so Spark does not evaluate it again for filters on its result.
    deduplicated_df = joined_df.select(
        "row",
        remove_spans_udf.asNondeterministic()(affected_text, "passages").alias("cut"),
    )
    updated_df = deduplicated_df.withColumn(
        "row", F.col("row").withField("text", F.coalesce("cut.text", "row.text"))
    )
    return updated_df.select(
        "row.*", F.coalesce("cut.removed", F.array()).alias("removed")
    )


def _chunk_texts(texts: DataFrame, window_size: int) -> DataFrame:
    """Split each text into chunks and return its number of `windows`, plus a hash and window range per chunk.

    The range [`low`, `high`) covers the windows that contain enough context to determine the chunk's boundaries.
    Windows are indexed by their first word.
    """

    def chunk_batches(batches: Batches) -> Batches:
        for batch in batches:
            window_counts, list_columns = [], {"digest": [], "low": [], "high": []}
            for normalized_text in map(
                chunking.evenly_spaced, batch["text"].cast(pa.binary()).to_pylist()
            ):
                offsets, word_offsets, context_start, context_end = (
                    chunking.find_chunk_boundaries(normalized_text)
                )
                window_counts.append(max(word_offsets[-1] - window_size + 1, 0))
                list_columns["digest"].append(
                    chunking.hash_chunks(normalized_text, offsets)
                )
                list_columns["low"].append((context_end - window_size).astype(np.int32))
                list_columns["high"].append((context_start + 1).astype(np.int32))
            columns = {
                "key": batch["key"],
                "windows": pa.array(window_counts, pa.int32()),
            }
            yield pa.record_batch(
                columns
                | {name: to_list_array(parts) for name, parts in list_columns.items()}
            )

    return map_text_batches(
        texts,
        chunk_batches,
        _schema_with_key(
            texts, "windows int, digest array<long>, low array<int>, high array<int>"
        ),
    )


def _find_candidate_windows(chunked_df: DataFrame, workspace: Workspace) -> DataFrame:
    """Return the boundaries of the window spans not ruled out by a unique chunk, omitting texts that have none."""
    chunks = chunked_df.select("key", F.posexplode("digest").alias("chunk", "digest"))
    duplicate_hashes = workspace.store(
        chunks.groupBy("digest").count().where("count > 1").select("digest")
    )
    duplicate_chunks = (
        skew_aware_join(chunks, duplicate_hashes, "digest")
        .groupBy("key")
        .agg(F.collect_set("chunk").alias("shared"))
    )

    def prune_windows(batches: Batches) -> Batches:
        for batch in batches:
            results = []
            list_columns = (
                to_numpy_views(batch[name]) for name in ("low", "high", "shared")
            )
            for num_windows, low, high, duplicate_indices in zip(
                batch["windows"].to_pylist(), *list_columns, strict=True
            ):
                low = np.maximum(low, 0)
                high = np.minimum(high, num_windows)
                unique_mask = low < high
                unique_mask[duplicate_indices] = False
                results.append(
                    _mask_to_boundaries(
                        ~_spans_to_mask(
                            low[unique_mask], high[unique_mask], num_windows
                        )
                    )
                )
            yield pa.record_batch(
                {"key": batch["key"], "candidates": to_list_array(results)}
            )

    joined_df = chunked_df.drop("digest").join(
        hint_shuffle_hash(duplicate_chunks), "key", "left"
    )
    filled_df = joined_df.withColumn("shared", F.coalesce("shared", F.array()))
    return (
        filled_df.mapInArrow(
            prune_windows, _schema_with_key(chunked_df, "candidates array<int>")
        )
        .where("size(candidates) > 0")
        .distinct()
    )


def _find_first_occurrences(candidate_texts: DataFrame, window_size: int) -> DataFrame:
    """Return `firsts` for each text: the indices of its candidate windows that have no earlier occurrence."""

    def hash_windows(batches: Batches) -> Batches:
        for batch in batches:
            list_columns = {"digest": [], "bytes": [], "start": []}
            texts = map(
                chunking.evenly_spaced, batch["text"].cast(pa.binary()).to_pylist()
            )
            for normalized_text, boundaries in zip(
                texts, to_numpy_views(batch["candidates"]), strict=True
            ):
                space_offsets = np.flatnonzero(
                    np.frombuffer(normalized_text, np.uint8) == chunking.SPACE
                )
                starts = np.flatnonzero(
                    _spans_to_mask(boundaries[::2], boundaries[1::2], boundaries[-1])
                )
                list_columns["digest"].append(
                    chunking.hash_spans(
                        normalized_text,
                        space_offsets[starts],
                        space_offsets[starts + window_size],
                    )
                )
                list_columns["bytes"].append(
                    (
                        space_offsets[starts + window_size] - space_offsets[starts]
                    ).astype(np.int32)
                )
                list_columns["start"].append(starts.astype(np.int32))
            yield pa.record_batch(
                {"key": batch["key"]}
                | {name: to_list_array(parts) for name, parts in list_columns.items()}
            )

    hashed_df = map_text_batches(
        candidate_texts,
        hash_windows,
        _schema_with_key(
            candidate_texts, "digest array<long>, bytes array<int>, start array<int>"
        ),
    )
    windows = hashed_df.select(
        "key", F.inline(F.arrays_zip("digest", "bytes", "start"))
    )
    first_occurrences = windows.groupBy("digest", "bytes").agg(
        F.min(id_sort_key("key", "start")).alias("first")
    )
    return (
        first_occurrences.select("first.key", "first.start")
        .groupBy("key")
        .agg(F.collect_list("start").alias("firsts"))
    )


def _find_duplicate_spans(
    candidates: DataFrame, first_occurrences: DataFrame, window_size: int
) -> DataFrame:
    """Return the boundaries of the word spans covered by duplicate windows, omitting texts that have none.

    A duplicate window is a candidate that is not in `first_occurrences`.
    """

    def merge_duplicate_windows(batches: Batches) -> Batches:
        for batch in batches:
            results = []
            for boundaries, first_indices in zip(
                to_numpy_views(batch["candidates"]),
                to_numpy_views(batch["firsts"]),
                strict=True,
            ):
                duplicate_mask = _spans_to_mask(
                    boundaries[::2], boundaries[1::2], boundaries[-1]
                )
                duplicate_mask[first_indices] = False
                starts = np.flatnonzero(duplicate_mask)
                results.append(
                    _mask_to_boundaries(
                        _spans_to_mask(
                            starts, starts + window_size, boundaries[-1] + window_size
                        )
                    )
                )
            yield pa.record_batch(
                {"key": batch["key"], "passages": to_list_array(results)}
            )

    joined_df = candidates.join(
        hint_shuffle_hash(first_occurrences), "key", "left"
    ).withColumn("firsts", F.coalesce("firsts", F.array()))
    return joined_df.mapInArrow(
        merge_duplicate_windows, _schema_with_key(candidates, "passages array<int>")
    ).where("size(passages) > 0")


def _remove_spans(text: bytes, boundaries: Sequence[int]) -> dict:
    """Remove the given word spans and their trailing whitespace, returning the new text and the removed spans."""
    word_starts = [word.start() for word in re.finditer(WORD.encode(), text)] + [
        len(text)
    ]
    byte_offsets = [0, *(word_starts[word] for word in boundaries), len(text)]
    remaining_text = b"".join(
        text[start:end]
        for start, end in zip(byte_offsets[::2], byte_offsets[1::2], strict=True)
    )
    spans = zip(boundaries[::2], boundaries[1::2], strict=True)
    return {
        "text": (
            remaining_text.rstrip() if byte_offsets[-2] == len(text) else remaining_text
        ).decode(),
        "removed": [
            {"first_word": start_word, "words": end_word - start_word}
            for start_word, end_word in spans
        ],
    }


def _schema_with_key(df: DataFrame, columns_ddl: str) -> str:
    return f"key {df.schema['key'].dataType.simpleString()}, {columns_ddl}"


def _spans_to_mask(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Return a boolean mask of length `size` that is true inside any [start, end) span."""
    return (
        np.cumsum(
            np.bincount(starts, minlength=size + 1)
            - np.bincount(ends, minlength=size + 1)
        )[:size]
        > 0
    )


def _mask_to_boundaries(mask: np.ndarray) -> np.ndarray:
    """Return alternating start and exclusive end indices for the runs of true values in `mask`."""
    padded = np.concatenate([[False], mask, [False]])
    return np.flatnonzero(padded[1:] != padded[:-1]).astype(np.int32)
