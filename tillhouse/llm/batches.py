"""Helpers for processing Arrow batches within a task using bounded memory."""

from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

SLICE_BYTES = 8 << 20
BATCH_BYTES_CONF_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"

Batches = Iterator[pa.RecordBatch]


def map_text_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: StructType | str
) -> DataFrame:
    """Run `mapInArrow` on batches with about `SLICE_BYTES` of `text`, releasing unused memory after each."""
    limit_batch_bytes(df)

    def map_slices(batches: Batches) -> Batches:
        for result in func(_slice_text_batches(batches)):
            yield result
            pa.default_memory_pool().release_unused()

    return df.mapInArrow(map_slices, schema)


def limit_batch_bytes(df: DataFrame) -> None:
    """Lower the session's Arrow batch size limit, unless it is already configured.

    The JVM and the Python worker each keep several off-heap buffers of that size, and Spark's default is 64 MB.
    """
    if df.sparkSession.conf.get(BATCH_BYTES_CONF_KEY, None) is None:
        df.sparkSession.conf.set(BATCH_BYTES_CONF_KEY, str(SLICE_BYTES * 3 // 4))


def _slice_text_batches(batches: Batches) -> Batches:
    """Split batches on row boundaries into slices with about `SLICE_BYTES` of `text` each."""
    for batch in batches:
        sizes = pc.binary_length(batch["text"]).fill_null(0).to_numpy()
        boundaries = (
            np.flatnonzero(np.diff(np.cumsum(sizes, dtype=np.int64) // SLICE_BYTES)) + 1
        )
        yield from (
            batch[start:end]
            for start, end in pairwise([0, *boundaries, len(batch)])
            if end > start
        )


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return a flat array of all words and each text's offsets into it. A null text has no words."""
    word_lists = pc.ascii_split_whitespace(texts.fill_null(""))
    words = word_lists.flatten()
    is_empty = pc.equal(pc.binary_length(words), 0)
    offsets = word_lists.offsets.to_numpy()
    n_empty_before = np.searchsorted(
        np.flatnonzero(is_empty.to_numpy(zero_copy_only=False)), offsets
    )
    return words.filter(pc.invert(is_empty)).cast(pa.string()), offsets - n_empty_before


def to_list_array(arrays: Sequence[np.ndarray]) -> pa.ListArray:
    """Build an Arrow list array with one list per input array. `arrays` must not be empty."""
    offsets = np.cumsum([0, *map(len, arrays)])
    return pa.ListArray.from_arrays(
        pa.array(offsets, pa.int32()), np.concatenate(arrays)
    )


def to_numpy_views(list_array: pa.Array) -> list[np.ndarray]:
    """Return a zero-copy NumPy view of each row of a numeric list column."""
    values = list_array.values.to_numpy()
    return [values[start:end] for start, end in pairwise(list_array.offsets.to_numpy())]
