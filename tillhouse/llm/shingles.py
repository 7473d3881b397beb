"""Compute each text's set of shingles (word n-grams) as 64-bit hashes."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from tillhouse.llm.batches import Batches, to_list_array, map_text_batches, split_words

# Fibonacci hashing constant: the odd number nearest to 2**64 divided by the golden ratio.
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def with_shingles(
    texts_df: DataFrame, ngram_size: int, share: float = 1.0
) -> DataFrame:
    """Replace `text` with its shingle set's `size`, 128-bit `digest` and `shingles`.

    ASCII letters are lowercased. A text shorter than `ngram_size` words yields one shingle, and a text without words
    yields none. A `share` below 1 samples the shingles in that fraction of the hash range; size and digest still
    describe the full set.
    """
    max_hash = np.uint64(min(int(share * 2**64), 2**64 - 1))
    passthrough_schema = texts_df.drop("text").schema

    def compute_shingles(batches: Batches) -> Batches:
        for batch in batches:
            shingle_sets = [
                _shingle_set(hashes, ngram_size)
                for hashes in _hash_words(batch["text"])
            ]
            shingle_columns = {
                "size": [len(shingles) for shingles in shingle_sets],
                "digest": [
                    xxhash.xxh3_128_digest(shingles.tobytes())
                    for shingles in shingle_sets
                ],
                "shingles": to_list_array(
                    [
                        shingles[shingles <= max_hash].view(np.int64)
                        for shingles in shingle_sets
                    ]
                ),
            }
            yield pa.record_batch(
                {name: batch[name] for name in passthrough_schema.names}
                | shingle_columns
            )

    shingle_schema = StructType.fromDDL(
        "size long, digest binary, shingles array<long>"
    )
    return map_text_batches(
        texts_df, compute_shingles, StructType([*passthrough_schema, *shingle_schema])
    )


def _hash_words(texts: pa.Array) -> list[np.ndarray]:
    words, offsets = split_words(pc.ascii_lower(texts))
    encoded = words.cast(pa.binary()).dictionary_encode()
    hashes = np.fromiter(
        map(
            xxhash.xxh3_64_intdigest, encoded.dictionary.to_numpy(zero_copy_only=False)
        ),
        np.uint64,
    )
    return np.split(hashes[encoded.indices.to_numpy()], offsets[1:-1])


def _shingle_set(word_hashes: np.ndarray, ngram_size: int) -> np.ndarray:
    """Return the sorted, deduplicated n-gram hashes of one text."""
    if not len(word_hashes):
        return word_hashes
    window_size = min(ngram_size, len(word_hashes))
    hashes = np.zeros(len(word_hashes) - window_size + 1, np.uint64)
    for offset in range(window_size):
        hashes = (hashes + word_hashes[offset : offset + len(hashes)]) * HASH_MULTIPLIER
        hashes ^= hashes >> 32
    hashes.sort()
    return hashes[np.concatenate([[True], hashes[1:] != hashes[:-1]])]
