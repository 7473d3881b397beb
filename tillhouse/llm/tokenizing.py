"""Turning texts into token ids inside a task, with a vocabulary file of the `tokenizers` library."""

import os
from functools import lru_cache

import numpy as np
import pyarrow as pa
import xxhash
from tokenizers import AddedToken, Tokenizer

from tillhouse.llm.batches import split_words

DEFAULT_VOCABULARY = "word_bpe_49k.json"
# What a worker remembers at most, which takes some 100 MB.
REMEMBERED_WORDS = 2_000_000
MAX_CACHED_IDS = 12_000_000
WORDS_PER_CALL = 256
SPACING_PROBE = " One  small\ttest,\n\nof 12 spaces. "


def default_vocabulary_path() -> str:
    """The usual vocabulary in the folder that TOKENIZER_DIR names. Executors must have it under the same path."""
    return os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)


class Encoder:
    """Gives the same ids as the tokenizer gives for whole texts, without adding special tokens.

    A tokenizer that drops white space encodes each word on its own. Most words repeat, so for such a tokenizer
    every distinct word is encoded once and its ids are gathered by Arrow, which is several times as fast.
    With `plain_specials`, the name of a special token in a text is ordinary text.
    """

    def __init__(self, vocabulary: str, plain_specials: bool = False):
        # A task has one core, and threads of the tokenizer's own would only take time from its neighbours.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_file(vocabulary)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._tokenizer.encode_special_tokens = plain_specials
        self._by_word = self._ids_of([SPACING_PROBE]).values.equals(
            self._ids_of(SPACING_PROBE.split()).values
        )
        # Per remembered word, both halves of its digest and its place in `_ids`. The last column ends every search.
        self._known = np.full((3, 1), np.iinfo(np.int64).max)
        self._ids = self._ids_of([])
        if self._by_word:
            # With a token for the space, one call encodes many words and still shows where each of them ends.
            self._tokenizer.add_tokens([AddedToken(" ", normalized=False)])

    def encode(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts, each followed by `end_id`, and the bounds of each text. Null counts as empty."""
        if self._by_word:
            words, word_bounds = split_words(texts)
            encoded = self._ids_of_words(words)
            bounds = encoded.offsets.to_numpy()[word_bounds]
        else:
            encoded = self._ids_of(texts.fill_null("").to_pylist())
            bounds = encoded.offsets.to_numpy()
        return np.insert(
            encoded.values.to_numpy(), bounds[1:], end_id
        ), bounds + np.arange(len(bounds))

    def _ids_of(self, texts: list[str]) -> pa.ListArray:
        encodings = (
            self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[0]
            for text in texts
        )
        return pa.array(
            [np.array(encoding.ids, np.uint32) for encoding in encodings],
            pa.list_(pa.uint32()),
        )

    def _ids_of_new_words(self, words: list[str]) -> pa.ListArray:
        lines = [
            " ".join(words[at : at + WORDS_PER_CALL]) + " "
            for at in range(0, len(words), WORDS_PER_CALL)
        ]
        ids = self._ids_of(lines).values.to_numpy()
        spaces = np.flatnonzero(ids == self._tokenizer.token_to_id(" "))
        bounds = np.append(0, spaces - np.arange(len(words)))
        return pa.ListArray.from_arrays(
            pa.array(bounds, pa.int32()), np.delete(ids, spaces)
        )

    def _ids_of_words(self, words: pa.Array) -> pa.ListArray:
        coded = words.dictionary_encode()
        spelled = coded.dictionary.cast(pa.binary()).to_numpy(zero_copy_only=False)
        digests = np.frombuffer(
            b"".join(map(xxhash.xxh3_128_digest, spelled)), np.int64
        ).reshape(-1, 2)
        # Looking sorted digests up in sorted digests walks through memory in order, unlike a dictionary of words.
        order = np.argsort(digests[:, 0])
        keys, checks = digests[order].T
        slots = np.searchsorted(self._known[0], keys)
        found_keys, found_checks, places = self._known[:, slots]
        new = np.flatnonzero((found_keys != keys) | (found_checks != checks))
        places[new] = len(self._ids) + np.arange(len(new))
        new_words = (
            coded.dictionary.take(order[new]).to_numpy(zero_copy_only=False).tolist()
        )
        ids = pa.concat_arrays([self._ids, self._ids_of_new_words(new_words)])
        # Frequent words turn up early, so the earliest are the ones worth keeping.
        if len(ids) <= REMEMBERED_WORDS and len(ids.values) <= MAX_CACHED_IDS:
            self._known = np.insert(
                self._known, slots[new], [keys[new], checks[new], places[new]], axis=1
            )
            self._ids = ids
        return ids.take(places[np.argsort(order)]).take(coded.indices)


@lru_cache(maxsize=1)
def shared_encoder(vocabulary: str, plain_specials: bool = False) -> Encoder:
    """The worker's encoder, which keeps what it remembers from task to task."""
    return Encoder(vocabulary, plain_specials)
