"""Count tokens per document in flat, unindexed token files.

A file contains only fixed-width token ids, with a separator id after each document. Tasks scan blocks of the file for
separators independently. A prefix scan over per-block summaries then gives each block the number of preceding
documents and the end offset of the last one, even when a document spans multiple blocks.
"""

from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillhouse.llm import raw_files
from tillhouse.llm.batches import Batches, to_list_array, map_text_batches
from tillhouse.llm.tokenizing import shared_encoder
from tillhouse.storage.scratch import materialize

BLOCK_TOKENS = 4 << 20


def count_tokens(
    spark: SparkSession,
    path: str,
    separator: int,
    id_type: str = "<u2",
    block_tokens: int = BLOCK_TOKENS,
) -> DataFrame:
    """Return one row per document in the files at `path`, reading token ids as the NumPy dtype `id_type`.

    The columns are `path`, `ordinal` (zero-based within the file), `start` (token offset in the file), `n_tokens`
    (excluding the separator) and `terminated`. Consecutive separators delimit an empty document. Tokens after a file's
    last separator form an unterminated document. An empty file has no documents, and a file that ends partway through
    an id raises an error.
    """
    token_bytes = np.dtype(id_type).itemsize

    def find_document_ends(batches: Batches) -> Batches:
        for block in chain.from_iterable(batch.to_pylist() for batch in batches):
            if block["file_bytes"] % token_bytes:
                raise ValueError(
                    f"{block['path']} does not hold whole ids of {token_bytes} bytes."
                )
            with raw_files.open_for_reading(block["path"]) as file:
                file.seek(block["start"])
                ids = np.frombuffer(file.read(block["end"] - block["start"]), id_type)
            offset = block["start"] // token_bytes
            file_tokens = block["file_bytes"] // token_bytes
            ends = np.flatnonzero(ids == separator) + offset
            if offset + len(ids) == file_tokens and ids[-1] != separator:
                ends = np.append(ends, file_tokens)
            yield pa.record_batch(
                {
                    "path": [block["path"]],
                    "block": [offset],
                    "file_tokens": [file_tokens],
                    "ends": to_list_array([ends]),
                }
            )

    ranges_df = raw_files.plan_byte_ranges(spark, path, block_tokens * token_bytes)
    blocks_df = ranges_df.mapInArrow(
        find_document_ends,
        "path string, block long, file_tokens long, ends array<long>",
    )
    return _merge_block_spans(
        materialize(
            blocks_df.withColumns(
                {"documents": F.size("ends"), "last_end": F.array_max("ends")}
            )
        )
    )


def _merge_block_spans(blocks_df: DataFrame) -> DataFrame:
    """Convert per-block end offsets into one row per document.

    The window processes only one small summary row per block, not the arrays of separator offsets.
    """
    preceding_window = (
        Window.partitionBy("path")
        .orderBy("block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets_df = blocks_df.select(
        "path",
        "block",
        F.coalesce(F.sum("documents").over(preceding_window), F.lit(0)).alias(
            "documents_before"
        ),
        F.coalesce(F.max("last_end").over(preceding_window), F.lit(-1)).alias(
            "end_before"
        ),
    )
    previous_ends = F.slice(
        F.array_prepend("ends", F.col("end_before")), 1, F.col("documents")
    )
    spans = F.arrays_zip(previous_ends.alias("previous"), F.col("ends").alias("end"))
    docs_df = blocks_df.join(offsets_df, ["path", "block"]).select(
        "*", F.posexplode(spans).alias("place", "span")
    )
    start = F.col("span.previous") + 1
    end = F.col("span.end")
    return docs_df.select(
        "path",
        (F.col("documents_before") + F.col("place")).alias("ordinal"),
        start.alias("start"),
        (end - start).alias("n_tokens"),
        (end < F.col("file_tokens")).alias("terminated"),
    )


def write_token_files(
    docs_df: DataFrame,
    output_dir: str,
    vocabulary: str,
    separator: int,
    id_type: str = "<u2",
) -> DataFrame:
    """Tokenize `docs_df` into one flat file per task and return each row's `doc_id`, `file` name and `ordinal` in it.

    A null or empty text is written as just a separator. Every row is written, even if its id is null or duplicated.
    Special token strings are encoded as plain text. Text that encodes to the separator id raises an error.
    """
    output_dir = raw_files.create_output_folder(docs_df.sparkSession, output_dir)

    def write_partition(batches: Batches) -> Batches:
        file_name = raw_files.task_file_name(".bin")
        num_written = 0
        with raw_files.published_file(output_dir, file_name) as file:
            for batch in batches:
                ids, _ = shared_encoder(vocabulary, plain_specials=True).encode(
                    batch["text"], separator
                )
                if (
                    np.count_nonzero(ids == separator) != len(batch)
                    or ids.max() > np.iinfo(id_type).max
                ):
                    raise ValueError(
                        f"A text holds the separator {separator}, or an id too large for {id_type}."
                    )
                file.write(ids.astype(id_type).tobytes())
                ordinals = np.arange(
                    num_written, num_written := num_written + len(batch)
                )
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"],
                        "file": [file_name] * len(batch),
                        "ordinal": ordinals,
                    }
                )

    texts_df = docs_df.select(
        F.col("doc_id").cast("long"), "text"
    ).sortWithinPartitions("doc_id", "text")
    return materialize(
        map_text_batches(
            texts_df, write_partition, "doc_id long, file string, ordinal long"
        )
    )
