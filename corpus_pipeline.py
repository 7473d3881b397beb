"""Pipeline that turns raw documents into packed training sequences.

Each stage takes a SparkSession, the previous stage's output, and the source table directory. All stages but the last
preserve the input schema, including any extra columns. Empty input produces empty output.

    spark-submit corpus_pipeline.py /data/crawl /data/corpus
"""

import json
from argparse import ArgumentParser
from collections.abc import Sequence
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.llm import jaccard, mixing, packing, passages, quality
from tillhouse.llm.documents import read_table
from tillhouse.llm.tokenizing import default_vocabulary_path
from tillhouse.session import build_session
from tillhouse.storage.files import Files, list_files, listing_digest
from tillhouse.storage.scratch import (
    create_scratch_folder,
    materialize_in,
    write_measured,
)


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop null, short and repetitive texts, and outliers per language and source. Null is a valid grouping key."""
    return quality.keep_good(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate at 80% Jaccard similarity of five-word shingles, keeping one row with the smallest id per group."""
    return jaccard.keep_one_per_group(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove later occurrences of passages of 50 or more words, and drop documents that become empty as a result."""
    deduped_df = passages.remove_duplicate_passages(
        docs.select("doc_id", "text", F.struct("*").dropFields("text").alias("rest"))
    )
    has_removals = F.size("removed") > 0
    n_chars = F.when(has_removals, F.length("text")).otherwise(F.col("rest.n_chars"))
    updated_columns = {"text": F.col("text"), "n_chars": n_chars}
    columns = [
        updated_columns.get(name, F.col("rest")[name]).alias(name)
        for name in docs.columns
    ]
    return deduped_df.filter(~has_removals | (F.col("text") != "")).select(columns)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample half the tokens with temperature-scaled source, language and topic shares. Null is its own category."""
    return mixing.sample_mixture(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document piece, with its token ids and its position in a 2048-token sequence."""
    return packing.pack(packing.split_into_pieces(docs, default_vocabulary_path()))


STAGES = [
    ("quality_rules", filter_by_quality),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_passages", cut_repeated_passages),
    ("source_mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table, materializing each result to shared storage for the next stage."""
    docs = read_table(spark, sf_dir, "documents")
    previous_folder = None
    for name, stage in STAGES:
        folder = create_scratch_folder(spark, name)
        docs, _ = materialize_in(folder.path, stage(spark, docs, sf_dir))
        if previous_folder:
            previous_folder.remove()
        previous_folder = folder
    return docs


def build(spark: SparkSession, sf_dir: str, output: str) -> dict[str, dict]:
    """Like `run`, but checkpoint every stage in `output` and finish by assembling the pieces into `sequences`.

    Returns a manifest per stage with its row count (`rows`) and its `folder` relative to `output`. A manifest is
    published only after the stage is fully written, so an interrupted build resumes after its last completed stage.
    Raises FileExistsError if `output` was built from different input files. Nothing in `output` is ever overwritten
    or deleted.
    """
    files, manifests = Files(spark, output), {}
    docs = read_table(spark, sf_dir, "documents")
    input_version = (
        list_files(spark, f"{sf_dir}/documents.parquet")
        .agg(listing_digest())
        .first()[0]
    )
    for name, stage in [*STAGES, ("sequences", _assemble_sequences)]:
        if f"{name}.json" not in files.names(output):
            folder = f"{name}/{uuid4().hex}"
            row_count = write_measured(
                stage(spark, docs, sf_dir), f"{output}/{folder}"
            )["rows"]
            manifest = {"rows": row_count, "folder": folder, "made_from": input_version}
            files.publish_text(f"{output}/{name}.json", json.dumps(manifest), output)
        manifest = manifests[name] = json.loads(
            files.read_text(f"{output}/{name}.json")
        )
        if manifest.pop("made_from") != input_version:
            raise FileExistsError(
                f"The stage {name} in {output} was made from other input. Choose a new folder."
            )
        docs = spark.read.parquet(f"{output}/{manifest['folder']}")
        input_version = manifest["folder"]
    return manifests


def _assemble_sequences(
    spark: SparkSession, pieces: DataFrame, sf_dir: str
) -> DataFrame:
    return packing.build_sequences(pieces)


def main(
    arguments: Sequence[str] | None = None, spark: SparkSession | None = None
) -> None:
    parser = ArgumentParser(
        description="Turn documents into packed training sequences. Repeat a command to resume it."
    )
    parser.add_argument("tables", help="folder that holds documents.parquet")
    parser.add_argument("output", help="folder for the result of every stage")
    args = parser.parse_args(arguments)
    try:
        manifests = build(spark or build_session(), args.tables, args.output)
    except FileExistsError as error:
        parser.exit(1, f"{error}\n")
    for name, manifest in manifests.items():
        print(
            f"{name:<18}{manifest['rows']:>16,} rows  {args.output}/{manifest['folder']}"
        )


if __name__ == "__main__":
    main()
