"""Run the operators over full tables with standard settings. Each query takes a SparkSession and the data directory."""

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.llm import (
    class_model,
    jaccard,
    mixing,
    packing,
    passages,
    quality,
    search,
    sharding,
)
from tillhouse.llm.documents import read_table, text_or_empty
from tillhouse.llm.tokenizing import default_vocabulary_path
from tillhouse.storage.scratch import materialize, create_scratch_folder


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 5 other vectors by inner product for every 50th embedding, quantized in steps of 1/256."""
    vectors = search.quantize(
        read_table(spark, data_dir, "embeddings"), "vec_id", "embedding", scale=256
    )
    hits = search.top_k(
        search.build_index(vectors), vectors.filter(F.col("id") % 50 == 0), k=5
    )
    return hits.withColumnRenamed("id", "vec_id")


def class_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a class-based bigram model, holding out one seventh of them from training."""
    docs = read_table(spark, data_dir, "documents")
    is_held_out = (F.crc32(F.col("doc_id").cast("string")) % 7).eqNullSafe(2)
    model = class_model.train(docs.filter(~is_held_out))
    train_tokens = F.lit(model.tokens).cast("long").alias("train_tokens")
    return model.score(docs).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        train_tokens,
        "base_score",
        "score",
        "perplexity",
    )


def shard_assignments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to one of 16 shards of similar byte size. `slot` is its position within the shard."""
    docs = sharding.with_sharding_columns(read_table(spark, data_dir, "documents"))
    records = materialize(
        docs.select(
            "doc_id", "size", "group", F.crc32(text_or_empty()).alias("text_crc32")
        )
    )
    with create_scratch_folder(spark, "slot-maps") as slot_map_dir:
        sharding.SlotMap.plan(records, shards=16).save(spark, slot_map_dir)
        slot_map = sharding.SlotMap.load(spark, slot_map_dir)
    return sharding.with_positions(slot_map.assign(records)).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        F.col("position").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"),
        "virtual_slot",
        F.lit(slot_map.version).alias("map_version"),
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's connected component and link count in the near-duplicate graph.

    Documents are linked when their four-word shingles have a Jaccard similarity of at least 85%.
    """
    groups = jaccard.find_near_duplicates(
        read_table(spark, data_dir, "documents"), words=4, threshold=Fraction(85, 100)
    )
    return groups.select("doc_id", "n_shingles", "component_id", "n_links")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's metrics and whether it passes the base rules and the bounds for its language and source."""
    metric_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    evaluated_df = quality.evaluate_quality(read_table(spark, data_dir, "documents"))
    return evaluated_df.select(
        "doc_id",
        *metric_columns,
        "base_failed",
        "kept",
        F.array_join("failed_rules", ",").alias("failed")
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 2048-token sequences and return each piece's position, with a checksum replacing its ids."""
    pieces = packing.split_into_pieces(
        read_table(spark, data_dir, "documents"), default_vocabulary_path()
    )
    return packing.pack(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))


def calibrated_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability and `sampled` flag under temperature sampling with a 50% token budget."""
    features_df = materialize(
        read_table(spark, data_dir, "documents").select(
            "doc_id", *mixing.sampling_features()
        )
    )
    return mixing.draw_sample(features_df).drop("draw")


def deduplicated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate passages of 50 or more words and return each text with its removed passage and word counts."""
    return passages.remove_duplicate_passages(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    ).select(
        "doc_id",
        F.size("removed").cast("long").alias("removed_passages"),
        F.aggregate(
            "removed.words", F.lit(0).cast("long"), lambda acc, x: acc + x
        ).alias("removed_words"),
        "text",
    )
