"""Text scoring with a class bigram model: P(word | previous) = P(class | previous class) * P(word | class).

A text is tokenized into ASCII-lowercased words plus an end token, which also serves as the first word's context.
Classes are learned over *units*. Each sufficiently frequent word has its own unit. Rare words have too little context
to cluster individually, so rare and unseen words are grouped into units by suffix, each word keeping its own count.

All counts cover the full corpus, so the vocabulary table grows with it. Only a bounded lexicon of the most frequent
words is broadcast. Out-of-lexicon words are looked up with a join, from which the frequent keys are thus excluded.
"""

import math
import zlib
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm import exchange
from tillhouse.llm.batches import Batches, map_text_batches, split_words
from tillhouse.operators.joins import skew_aware_join
from tillhouse.operators.ranks import add_ntile
from tillhouse.storage.scratch import Workspace, materialize, materialize_measured

END_UNIT = 0
# Sentinel unit for a word that still has to be resolved by the vocabulary join.
OUT_OF_LEXICON = -1
SUFFIX_LENGTH = 3
SUFFIX_BUCKETS = 512
FIRST_WORD_UNIT = 1 + SUFFIX_BUCKETS
# These limits cap the broadcast at 12 MB of words and counts.
MAX_LEXICON_WORDS = 1 << 18
LEXICON_WORD_BYTES = 32
# Absolute discount subtracted from each rare word's count and reserved for unseen words in the same unit.
DISCOUNT = 0.75
OUT_OF_LEXICON_TOKENS_TYPE = "array<struct<word string, previous int, previous_word string, next int, next_count long>>"


@dataclass(frozen=True)
class Lexicon:
    """Broadcast lookup table of frequent words with their counts and units."""

    words: pa.Array
    counts: np.ndarray
    units: np.ndarray

    def look_up(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each word's unit and count, falling back to its suffix unit and 0 if it is not in the lexicon."""
        encoded = words.dictionary_encode()
        ranks = (
            pc.index_in(encoded.dictionary, self.words)
            .fill_null(len(self.words))
            .to_numpy()
        )
        units = np.append(self.units, np.int32(OUT_OF_LEXICON))[ranks]
        is_missing = ranks == len(self.words)
        units[is_missing] = _suffix_units(encoded.dictionary.filter(is_missing))
        codes = encoded.indices.to_numpy()
        return units[codes], np.append(self.counts, 0)[ranks][codes]


@dataclass(frozen=True)
class Probabilities:
    """Model parameters: class per unit, weight per class, unseen-word weight per suffix and log10 P(class | class)."""

    classes: np.ndarray
    class_weights: np.ndarray
    unseen_weights: np.ndarray
    transitions: np.ndarray

    def log10(
        self, prev_units: np.ndarray, units: np.ndarray, counts: np.ndarray
    ) -> np.ndarray:
        """Return each token's log10 probability. A training count of 0 denotes an unseen word or the end token."""
        seen_weights = np.where(units >= FIRST_WORD_UNIT, counts, counts - DISCOUNT)
        unseen_weights = self.unseen_weights.take(units, mode="clip")
        classes = self.classes[units]
        emissions = (
            np.where(counts > 0, seen_weights, unseen_weights)
            / self.class_weights[classes]
        )
        return self.transitions[self.classes[prev_units], classes] + np.log10(emissions)


@dataclass(frozen=True)
class ClassModel:
    """A trained class bigram model. `vocabulary` holds each training word and its count; `units` adds its unit.

    The `tokens` and `types` counts include the end token, which occurs once for each of the `texts`.
    """

    vocabulary: DataFrame
    units: DataFrame
    texts: int
    tokens: int
    types: int
    lexicon: Lexicon
    probabilities: Probabilities

    def score(self, docs: DataFrame) -> DataFrame:
        """Return `doc_id`, `n_tokens`, `n_known`, `base_score`, `score` and `perplexity` for each row of `docs`.

        `score` is the log10 probability of the whole text, and `base_score` is the same under an add-one unigram
        baseline. A null or empty text is scored as a single end token. Null and duplicate ids are passed through,
        and other columns are ignored.
        """
        scored_df = materialize(
            self._score_listed(docs).withColumn("row", F.monotonically_increasing_id())
        )
        token_scores_df = self._score_unlisted(
            _look_up_units(scored_df.select("row", F.inline("unlisted")), self.units)
        )
        corrections_df = token_scores_df.groupBy("row").agg(
            F.count_if(F.col("count") > 0).alias("more_known"),
            F.sum(F.log10(F.col("count") + 1)).alias("more_base"),
            F.sum("score").alias("more_score"),
        )
        base = (
            F.col("base")
            + F.zeroifnull("more_base")
            - F.col("n_tokens") * math.log10(self.tokens + self.types + 1)
        )
        score = F.col("score") + F.zeroifnull("more_score")
        return scored_df.join(corrections_df, "row", "left").select(
            "doc_id",
            "n_tokens",
            (F.col("known") + F.zeroifnull("more_known")).alias("n_known"),
            base.alias("base_score"),
            score.alias("score"),
            F.pow(F.lit(10.0), -score / F.col("n_tokens")).alias("perplexity"),
        )

    def _score_listed(self, docs: DataFrame) -> DataFrame:
        """Score each text, skipping out-of-lexicon words (returned in `unlisted`) and the token after each."""
        model_bc = docs.sparkSession.sparkContext.broadcast(
            (self.lexicon, self.probabilities, self.texts)
        )

        def score_batches(batches: Batches) -> Batches:
            lexicon, probabilities, n_texts = model_bc.value
            for batch in batches:
                units, counts, text_starts, out_of_lexicon = _tokenize_batch(
                    batch, lexicon
                )
                prev_units = np.roll(units, 1)
                in_lexicon = (prev_units != OUT_OF_LEXICON) & (units != OUT_OF_LEXICON)
                scores = np.where(
                    in_lexicon, probabilities.log10(prev_units, units, counts), 0
                )
                counts[units == END_UNIT] = n_texts
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"],
                        "n_tokens": np.diff(text_starts, append=len(units)),
                        "known": np.add.reduceat(
                            counts > 0, text_starts, dtype=np.int64
                        ),
                        "base": np.add.reduceat(np.log10(counts + 1), text_starts),
                        "score": np.add.reduceat(scores, text_starts),
                        "unlisted": out_of_lexicon,
                    }
                )

        schema = f"doc_id long, n_tokens long, known long, base double, score double, unlisted {OUT_OF_LEXICON_TOKENS_TYPE}"
        return map_text_batches(
            docs.select(F.col("doc_id").cast("long"), "text"), score_batches, schema
        )

    def _score_unlisted(self, tokens_df: DataFrame) -> DataFrame:
        """Score each resolved out-of-lexicon token, plus the next token unless it is also out of lexicon."""
        probs_bc = tokens_df.sparkSession.sparkContext.broadcast(self.probabilities)
        columns = ["previous", "unit", "count", "next", "next_count"]

        def score_batches(batches: Batches) -> Batches:
            for batch in batches:
                prev_units, units, counts, next_units, next_counts = (
                    batch[name].to_numpy() for name in columns
                )
                scores = probs_bc.value.log10(prev_units, units, counts)
                scores += np.where(
                    next_units != OUT_OF_LEXICON,
                    probs_bc.value.log10(units, next_units, next_counts),
                    0,
                )
                yield pa.record_batch(
                    {"row": batch["row"], "count": counts, "score": scores}
                )

        return tokens_df.select("row", *columns).mapInArrow(
            score_batches, "row long, count long, score double"
        )


def train(
    docs: DataFrame,
    classes: int = 64,
    min_count: int = 10,
    sweeps: int = 4,
    listed_words: int = MAX_LEXICON_WORDS,
) -> ClassModel:
    """Train a model on the `text` column of `docs`. Null texts count as empty, and texts are not deduplicated.

    Words with at least `min_count` occurrences get their own unit. `listed_words` caps the lexicon size and only
    affects whether a word is looked up by broadcast or by join. For an empty corpus, all suffixes are equally likely.
    """
    texts_df = docs.select("text")
    is_frequent = F.col("count") >= min_count
    vocab_df, stats = materialize_measured(
        _count_words(texts_df), words=F.sum("count"), clustered=F.count_if(is_frequent)
    )
    n_texts = texts_df.count()
    n_words = stats["words"] or 0
    n_units = FIRST_WORD_UNIT + stats["clustered"]
    frequent_df = materialize(
        _assign_unit_ids(vocab_df.filter(is_frequent), stats["clustered"])
    )
    rare_df = vocab_df.filter(~is_frequent).withColumn("unit", _suffix_unit())
    units_df = frequent_df.unionByName(rare_df)
    lexicon = _build_lexicon(units_df, n_words, listed_words)
    suffix_counts = (
        rare_df.groupBy("unit")
        .agg(F.sum("count").alias("count"), F.count("*").alias("types"))
        .collect()
    )
    seeds = sorted(
        suffix_counts + frequent_df.orderBy("unit").take(classes),
        key=lambda row: (-row["count"], row.unit),
    )
    n_blocks = exchange.block_count(n_words + n_texts, n_units)
    with Workspace(docs.sparkSession, "tokens") as workspace:
        bigrams_df = _count_bigrams(
            workspace.store(_encode_texts(texts_df, lexicon)), frequent_df, n_blocks
        )
        labels, pairs = exchange.cluster(
            bigrams_df, n_blocks, n_units, [row.unit for row in seeds], classes, sweeps
        )
    rare_types = np.zeros(FIRST_WORD_UNIT, np.int64)
    rare_types[[row.unit for row in suffix_counts]] = [
        row.types for row in suffix_counts
    ]
    probabilities = _estimate_probabilities(labels, pairs, n_texts, rare_types)
    return ClassModel(
        vocab_df,
        units_df,
        n_texts,
        n_words + n_texts,
        stats["rows"] + bool(n_texts),
        lexicon,
        probabilities,
    )


def _split_lowercase_words(batch: pa.RecordBatch) -> tuple[pa.Array, np.ndarray]:
    return split_words(pc.ascii_lower(batch["text"]))


def _suffix_unit(word_col: str = "word") -> Column:
    return (1 + F.crc32(F.right(word_col, F.lit(SUFFIX_LENGTH))) % SUFFIX_BUCKETS).cast(
        "int"
    )


def _suffix_units(words: pa.Array) -> np.ndarray:
    """Compute suffix units within a task. This is the Arrow equivalent of `_suffix_unit`."""
    suffixes = pc.utf8_slice_codeunits(words, -SUFFIX_LENGTH).dictionary_encode()
    units = [
        1 + zlib.crc32(suffix.encode()) % SUFFIX_BUCKETS
        for suffix in suffixes.dictionary.to_pylist()
    ]
    return np.array(units, np.int32)[suffixes.indices.to_numpy()]


def _tokenize_batch(
    batch: pa.RecordBatch, lexicon: Lexicon
) -> tuple[np.ndarray, np.ndarray, np.ndarray, pa.ListArray]:
    """Return each token's unit and lexicon count, and each text's start offset and out-of-lexicon tokens."""
    words, word_offsets = _split_lowercase_words(batch)
    word_units, word_counts = lexicon.look_up(words)
    missing_indices = np.flatnonzero(word_counts == 0)
    word_units[missing_indices] = OUT_OF_LEXICON
    units = np.insert(word_units, word_offsets[1:], END_UNIT)
    counts = np.insert(word_counts, word_offsets[1:], 0)
    positions = np.flatnonzero(units == OUT_OF_LEXICON)
    fields = {
        "word": words.take(missing_indices),
        "previous": units[positions - 1],
        "previous_word": words.take(
            pa.array(missing_indices - 1, mask=units[positions - 1] != OUT_OF_LEXICON)
        ),
        "next": units[positions + 1],
        "next_count": counts[positions + 1],
    }
    list_offsets = pa.array(np.searchsorted(missing_indices, word_offsets), pa.int32())
    out_of_lexicon = pa.ListArray.from_arrays(
        list_offsets, pa.record_batch(fields).to_struct_array()
    )
    return units, counts, word_offsets[:-1] + np.arange(len(batch)), out_of_lexicon


def _look_up_units(tokens_df: DataFrame, units_df: DataFrame) -> DataFrame:
    """Resolve `unit`, `count` and `previous` for out-of-lexicon tokens. Unmatched words get their suffix unit."""
    prev_df = units_df.select(F.col("word").alias("previous_word"), "unit")
    chained_df = skew_aware_join(
        tokens_df.filter(F.col("previous") == OUT_OF_LEXICON),
        prev_df,
        "previous_word",
        "left",
    )
    chained_df = chained_df.withColumn(
        "previous", F.coalesce("unit", _suffix_unit("previous_word"))
    ).drop("unit")
    with_prev_df = (
        tokens_df.filter(F.col("previous") != OUT_OF_LEXICON)
        .unionByName(chained_df)
        .drop("previous_word")
    )
    joined_df = skew_aware_join(
        with_prev_df, units_df, "word", "left", skewed_like=tokens_df
    )
    return joined_df.withColumns(
        {"unit": F.coalesce("unit", _suffix_unit()), "count": F.zeroifnull("count")}
    )


def _count_words(df: DataFrame) -> DataFrame:
    def count(batches: Batches) -> Batches:
        for batch in batches:
            yield pa.record_batch(
                pc.value_counts(_split_lowercase_words(batch)[0]).flatten(),
                names=["word", "count"],
            )

    return (
        map_text_batches(df, count, "word string, count long")
        .groupBy("word")
        .agg(F.sum("count").alias("count"))
    )


def _assign_unit_ids(words_df: DataFrame, n_words: int) -> DataFrame:
    """Assign a `unit` id to each of the `n_words` words in descending order of count."""
    ranked_df = add_ntile(
        words_df.withColumn("rarity", -F.col("count")),
        ["rarity", "word"],
        n_words,
        "rank",
    )
    return ranked_df.select(
        "word", "count", (FIRST_WORD_UNIT + F.col("rank")).alias("unit")
    )


def _build_lexicon(units_df: DataFrame, total_words: int, listed_words: int) -> Lexicon:
    # At most 32 * MAX_LEXICON_WORDS words can pass this filter, which bounds the size of the sort.
    frequent_df = units_df.filter(
        F.col("count") >= total_words / (32 * MAX_LEXICON_WORDS)
    )
    candidates_df = frequent_df.filter(F.octet_length("word") <= LEXICON_WORD_BYTES)
    top_words = (
        candidates_df.orderBy(F.desc("count"), "word").limit(listed_words).toArrow()
    )
    words = top_words["word"].combine_chunks().cast(pa.string())
    counts = top_words["count"].to_numpy()
    return Lexicon(words, counts, top_words["unit"].to_numpy())


def _encode_texts(texts_df: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Encode each text as packed unit ids (`units`) and a list of out-of-lexicon tokens (`unlisted`)."""
    lexicon_bc = texts_df.sparkSession.sparkContext.broadcast(lexicon)

    def encode(batches: Batches) -> Batches:
        for batch in batches:
            units, _, text_starts, out_of_lexicon = _tokenize_batch(
                batch, lexicon_bc.value
            )
            packed = [
                text_units.tobytes() for text_units in np.split(units, text_starts[1:])
            ]
            yield pa.record_batch({"units": packed, "unlisted": out_of_lexicon})

    return map_text_batches(
        texts_df, encode, f"units binary, unlisted {OUT_OF_LEXICON_TOKENS_TYPE}"
    )


def _count_bigrams(
    encoded_df: DataFrame, frequent_df: DataFrame, n_blocks: int
) -> DataFrame:
    """Count each bigram once: map-side if both tokens are in the lexicon, otherwise after the vocabulary join."""

    def count_in_lexicon(batches: Batches) -> Batches:
        for batch in batches:
            units = np.frombuffer(b"".join(batch["units"].to_pylist()), np.int32)
            prev_units = np.roll(units, 1)
            in_lexicon = (prev_units != OUT_OF_LEXICON) & (units != OUT_OF_LEXICON)
            yield exchange.count_neighbours(
                prev_units[in_lexicon], units[in_lexicon], n_blocks
            )

    def count_out_of_lexicon(batches: Batches) -> Batches:
        for batch in batches:
            prev_units, units, next_units = (
                column.to_numpy() for column in batch.columns
            )
            in_lexicon = next_units != OUT_OF_LEXICON
            yield exchange.count_neighbours(
                np.append(prev_units, units[in_lexicon]),
                np.append(units, next_units[in_lexicon]),
                n_blocks,
            )

    resolved_df = _look_up_units(
        encoded_df.select(F.inline("unlisted")), frequent_df
    ).select("previous", "unit", "next")
    counts_df = encoded_df.select("units").mapInArrow(
        count_in_lexicon, exchange.NEIGHBOURS_SCHEMA
    )
    return counts_df.unionByName(
        resolved_df.mapInArrow(count_out_of_lexicon, exchange.NEIGHBOURS_SCHEMA)
    )


def _estimate_probabilities(
    labels: np.ndarray, pairs: np.ndarray, n_texts: int, rare_types: np.ndarray
) -> Probabilities:
    """Estimate emissions by absolute discounting and transitions by Witten-Bell interpolation with class priors."""
    # Add a pseudocount to the end token and each suffix unit so that no text has zero probability.
    class_weights = pairs.sum(axis=1) + np.bincount(
        labels[:FIRST_WORD_UNIT], minlength=len(pairs)
    )
    unseen_weights = DISCOUNT * rare_types + 1
    unseen_weights[END_UNIT] += n_texts
    n_successors = np.maximum(np.count_nonzero(pairs, axis=1, keepdims=True), 1)
    priors = class_weights / class_weights.sum()
    transitions = (pairs + n_successors * priors) / (
        pairs.sum(axis=1, keepdims=True) + n_successors
    )
    log_transitions = np.log10(
        transitions, out=np.full_like(transitions, -np.inf), where=transitions > 0
    )
    return Probabilities(labels, class_weights, unseen_weights, log_transitions)
