"""Exact Jaccard similarity self-join of documents on their shingles (word n-grams), using prefix trees.

1. Deduplicate shingle sets, so each is joined once regardless of how many documents share it.
2. Prune sets with too many unique shingles to reach the threshold. Counting a fixed fraction of the hash range
   proves this for most sets; any others are retained, so there are no false negatives.
3. Sort the remaining shingles globally by ascending frequency. Shingles that occur in exactly the same sets are
   adjacent and collapse into one weighted *run*. Sets that differ only in their unique shingles share a *profile*,
   which is joined once.
4. Compare sets in the prefix trees of `tree_join`. A run's anchor is the smallest id of a set containing it, so a
   near-duplicate cluster is compared in one place rather than once per shingle. Tasks emit link counts and spanning
   forests, never pairs.
5. Merge the forests into connected components.

Shingles are compared by 64-bit hashes; nothing else is approximate.
"""

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.documents import (
    id_sort_key,
    to_keyed_rows,
    hint_shuffle_hash,
    row_key,
)
from tillhouse.llm.shingles import with_shingles
from tillhouse.llm.tree_join import (
    BLOCK_BITS,
    connecting_forests,
    meets_threshold,
    spanning_forests,
)
from tillhouse.operators.graphs import connected_components
from tillhouse.operators.joins import skew_aware_join
from tillhouse.storage.scratch import Workspace, materialize

SHINGLE_WORDS = 5
THRESHOLD = Fraction(4, 5)
# Step 2 samples this multiple of (1 - threshold), the fraction of shingles in which linked sets may differ.
PREFILTER_MARGIN = 1.75


def find_near_duplicates(
    docs: DataFrame,
    words: int = SHINGLE_WORDS,
    threshold: Fraction | float = THRESHOLD,
    block_bits: int = BLOCK_BITS,
    count_links: bool = True,
) -> DataFrame:
    """Return `doc_id`, `n_shingles`, `component_id`, `n_links`, `is_first` and `key` for each row of `docs`.

    Two documents are linked if their similarity is at least `threshold`. `component_id` is the smallest id in the
    connected component, and `is_first` flags that document. Null texts and texts without words have no links.
    Each row is a separate document, so duplicate rows link to each other. Null ids sort last, and other columns are
    ignored. Disabling `count_links` omits `n_links` and is much cheaper for large near-duplicate clusters.
    """
    threshold = Fraction(threshold).limit_denominator(1_000_000)
    if words < 1 or not 0 < threshold <= 1:
        raise ValueError(
            "An n-gram needs a word, and the threshold must be above 0 and at most 1."
        )
    texts_df = docs.select(row_key(), "text")
    with Workspace(docs.sparkSession, "jaccard") as workspace:
        sampled_df = with_shingles(
            texts_df, words, share=PREFILTER_MARGIN * float(1 - threshold)
        )
        indexed_df = workspace.store(
            sampled_df.withColumn("row", F.monotonically_increasing_id())
        )
        sets_df = workspace.store(_deduplicate_sets(indexed_df))
        candidates_df = workspace.store(
            _prune_isolated_sets(sets_df, indexed_df, threshold).select(
                "set_id", "copies", "first.key"
            )
        )
        candidate_texts_df = (
            texts_df.join(hint_shuffle_hash(candidates_df), "key")
            .drop("key")
            .dropDuplicates(["set_id"])
        )
        full_sets_df = workspace.store(with_shingles(candidate_texts_df, words))
        profiles_df = workspace.store(
            _build_profiles(full_sets_df, threshold, workspace)
        )
        groups_df = workspace.store(_group_by_profile(profiles_df))
        build_forests = spanning_forests if count_links else connecting_forests
        forests_df = workspace.store(
            build_forests(groups_df, threshold, block_bits, workspace)
        )
        labelled_df = workspace.store(
            _label_components(
                sets_df,
                profiles_df,
                workspace.store(_link_profile_groups(groups_df, forests_df, threshold)),
            )
        )
        representatives_df = workspace.store(
            labelled_df.groupBy("label").agg(F.min("first").alias("first"))
        )
        components_df = workspace.store(
            skew_aware_join(labelled_df.drop("first"), representatives_df, "label")
        )
        representative_key = F.coalesce("first.key", "key")
        link_cols = [F.zeroifnull("n_links").alias("n_links")] if count_links else []
        return materialize(
            skew_aware_join(
                indexed_df.select("key", "size", "digest"),
                components_df,
                "digest",
                "left",
            ).select(
                "key.doc_id",
                F.col("size").alias("n_shingles"),
                representative_key["doc_id"].alias("component_id"),
                *link_cols,
                (representative_key == F.col("key")).alias("is_first"),
                "key",
            )
        )


def keep_one_per_group(
    docs: DataFrame, words: int = SHINGLE_WORDS, threshold: Fraction | float = THRESHOLD
) -> DataFrame:
    """Return the first document of each component with all its columns, deduplicated on id and text."""
    keys_df = (
        find_near_duplicates(docs, words, threshold, count_links=False)
        .filter("is_first")
        .select("key")
    )
    return (
        to_keyed_rows(docs)
        .dropDuplicates(["key"])
        .join(hint_shuffle_hash(keys_df), "key", "left_semi")
        .select("row.*")
    )


def _deduplicate_sets(indexed_df: DataFrame) -> DataFrame:
    by_set = indexed_df.filter("size > 0").groupBy("digest", "size")
    return by_set.agg(
        F.min("row").alias("set_id"),
        F.count("*").alias("copies"),
        F.min(id_sort_key()).alias("first"),
    )


def _prune_isolated_sets(
    sets_df: DataFrame, indexed_df: DataFrame, threshold: Fraction
) -> DataFrame:
    """Drop sets with too many unique shingles to reach `threshold`.

    A shingle is unique to a set if its minimum row id and row count equal the set's `set_id` and `copies`.
    """
    by_shingle = indexed_df.select(
        "row", F.explode("shingles").alias("shingle")
    ).groupBy("shingle")
    shingle_stats_df = by_shingle.agg(
        F.min("row").alias("set_id"), F.count("*").alias("copies")
    )
    unique_counts_df = shingle_stats_df.groupBy("set_id", "copies").agg(
        F.count("*").alias("own")
    )
    max_overlap = F.col("size") - F.zeroifnull("own")
    return sets_df.join(unique_counts_df, ["set_id", "copies"], "left").filter(
        meets_threshold(max_overlap, F.col("size"), threshold)
    )


def _build_profiles(
    full_sets_df: DataFrame, threshold: Fraction, workspace: Workspace
) -> DataFrame:
    """Compute each set's globally ordered `runs`, total `shared` weight and `profile` key of size and run hashes."""
    postings_df = full_sets_df.select("set_id", F.explode("shingles").alias("shingle"))
    shingle_stats_df = postings_df.groupBy("shingle").agg(
        F.count("*").alias("holders"),
        F.min("set_id").alias("anchor"),
        F.bit_xor(F.xxhash64("set_id")).alias("which"),
    )
    shared_df = skew_aware_join(
        postings_df, workspace.store(shingle_stats_df.filter("holders > 1")), "shingle"
    )
    runs_df = shared_df.groupBy("set_id", "holders", "anchor", "which").agg(
        F.count("*").alias("weight")
    )
    sorted_runs = F.sort_array(
        F.collect_list(F.struct("holders", "anchor", "which", "weight"))
    )
    set_runs_df = runs_df.groupBy("set_id").agg(
        sorted_runs.alias("runs"), F.sum("weight").alias("shared")
    )
    joined_df = set_runs_df.join(
        full_sets_df.select("set_id", "size", "copies"), "set_id"
    )
    profile = F.struct(
        "size",
        F.xxhash64("runs").alias("long_hash"),
        F.hash("runs").alias("short_hash"),
    )
    return joined_df.filter(
        meets_threshold(F.col("shared"), F.col("size"), threshold)
    ).withColumn("profile", profile)


def _group_by_profile(profiles_df: DataFrame) -> DataFrame:
    return profiles_df.groupBy("profile", "size", "shared").agg(
        F.min("set_id").alias("node"),
        F.sum("copies").alias("documents"),
        F.first("runs").alias("runs"),
    )


def _link_profile_groups(
    groups_df: DataFrame, forests_df: DataFrame, threshold: Fraction
) -> DataFrame:
    """Return each linked profile's component `root` and its linked document counts `outside` and `among` its group."""
    roots_df = connected_components(
        forests_df.select("node", "root")
    ).withColumnRenamed("member", "node")
    link_counts_df = forests_df.groupBy("node").agg(F.sum("linked").alias("outside"))
    is_clique = meets_threshold(
        F.col("shared"), 2 * F.col("size") - F.col("shared"), threshold
    )
    linked_df = groups_df.join(link_counts_df, "node", "left").filter(
        is_clique | F.col("outside").isNotNull()
    )
    root = F.coalesce("root", "node").alias("root")
    clique_size = F.when(is_clique, F.col("documents")).alias("among")
    return linked_df.join(roots_df, "node", "left").select(
        "profile", root, "outside", clique_size
    )


def _label_components(
    sets_df: DataFrame, profiles_df: DataFrame, linked_groups_df: DataFrame
) -> DataFrame:
    """Return each set's component `label` and per-document link count."""
    linked_df = skew_aware_join(
        profiles_df.select("set_id", "profile"), linked_groups_df, "profile"
    )
    n_links = F.zeroifnull("outside") + F.coalesce("among", "copies") - 1
    label = F.coalesce("root", "set_id")
    return sets_df.join(linked_df, "set_id", "left").select(
        "digest", "first", label.alias("label"), n_links.alias("n_links")
    )
