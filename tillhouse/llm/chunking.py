"""Content-defined chunking of text with a gear rolling hash.

Chunk boundaries are the word boundaries at which the hash of the preceding bytes is a local minimum. They depend
only on nearby text, so an insertion changes the surrounding chunks and leaves all others unchanged.
"""

import numpy as np
import xxhash

# A 16-bit gear hash has a 16-byte window, which is two or three words.
HASH_BITS = 16
GEAR_TABLE = np.array(
    [xxhash.xxh32_intdigest(bytes([byte])) >> HASH_BITS for byte in range(256)],
    np.uint16,
)
# Radius of the local-minimum window, in words. Chunks are longer than this and average 2 * radius + 1 words.
BOUNDARY_RADIUS = 3
# Text with a short period has no local minimum. Force a boundary at this length, a multiple of all such periods.
MAX_WORDS = 24
SPACE = ord(" ")


def evenly_spaced(text: bytes) -> bytes:
    """Normalize whitespace to one space between words and at both ends, so line wrapping has no effect."""
    return b" ".join([b"", *text.split(), b""])


def gear_hashes(data: np.ndarray) -> np.ndarray:
    """Compute `hash = (hash << 1) + GEAR_TABLE[byte]` at every byte, doubling the window size on each pass."""
    hashes, window = GEAR_TABLE.take(data), 1
    while window < HASH_BITS:
        hashes[window:] += hashes[:-window] << window
        window *= 2
    return hashes


def find_chunk_boundaries(
    normalized_text: bytes,
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Return the byte and word offsets of the chunk boundaries in `evenly_spaced` text, including both ends.

    Also return the start and exclusive end word offsets of each chunk's *context*: any text containing those words
    produces the same chunk. If a chunk depends on where the text starts or ends, its context is out of bounds.
    """
    data = np.frombuffer(normalized_text, np.uint8)
    space_offsets = np.flatnonzero(data == SPACE)
    hashes = gear_hashes(data)[space_offsets].astype(np.int32)
    hashes[0] = hashes[-1] = -1
    is_local_min = np.ones(len(space_offsets), bool)
    for distance in range(1, BOUNDARY_RADIUS + 1):
        is_lower = hashes[distance:] < hashes[:-distance]
        is_local_min[distance:] &= is_lower
        is_local_min[:-distance] &= ~is_lower
    is_local_min[-1] = True
    positions = np.arange(len(space_offsets))
    last_local_min = np.maximum.accumulate(positions * is_local_min)
    word_offsets = np.flatnonzero((positions - last_local_min) % MAX_WORDS == 0)
    first_byte = space_offsets[
        np.maximum(last_local_min[word_offsets[:-1]] - BOUNDARY_RADIUS, 0)
    ] - (HASH_BITS - 1)
    context_start = np.searchsorted(space_offsets, first_byte, "right") - 1
    return (
        space_offsets[word_offsets],
        word_offsets,
        context_start,
        word_offsets[1:] + BOUNDARY_RADIUS + 1,
    )


def hash_chunks(normalized_text: bytes, offsets: np.ndarray) -> np.ndarray:
    """Return a 64-bit hash of each chunk between consecutive byte offsets."""
    return hash_spans(normalized_text, offsets[:-1], offsets[1:])


def hash_spans(
    normalized_text: bytes, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Return a 64-bit hash of each byte range [start, end)."""
    spans = (
        normalized_text[start:end]
        for start, end in zip(starts.tolist(), ends.tolist(), strict=True)
    )
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, spans), np.uint64, len(starts)
    ).view(np.int64)
