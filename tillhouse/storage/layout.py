"""File layout that clusters a table's rows by ID, so that reading or writing a few IDs opens only a few files.

Spark's range partitioning assigns each file a range of IDs, and each file is sorted. With sequential IDs, a batch of
recent changes therefore affects only the last few files. `spark.tillhouse.storage.partBytes` sets the target size.
Each file is sorted by a single task, so it is also limited to about `spark.tillhouse.skew.taskRows` rows.
"""

import math
from bisect import bisect_left
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import groupby

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.keys import bucket_index
from tillhouse.operators.skew import (
    ROWS_PER_TASK,
    UNKNOWN_BYTES,
    input_bytes,
    get_shuffle_partitions,
    get_rows_per_task,
    get_task_count_for_rows,
    estimate_task_count,
)
from tillhouse.storage.files import Files
from tillhouse.storage.scratch import write_measured

PART_BYTES = 64 * 1024 * 1024
# A single part is still written by a few tasks, unless it is tiny.
FILES_PER_PART = 8
MIN_FILE_BYTES = 256 * 1024
MAX_SMALL_PARTS = 12
MAX_OVERLAP = 4
NULL_ID = -(2**63)


@dataclass(frozen=True)
class Part:
    """Metadata for a table file or folder: its ID range, partition value (`section`) and high watermarks (`marks`)."""

    path: str
    bytes: int
    low: int
    high: int
    section: str | None
    marks: dict[str, str | None]
    rows: int = 0


@dataclass(frozen=True)
class Layout:
    """A layout in which files are range-partitioned on the integer column `id` and sorted by `order`.

    `section` is a low-cardinality partition column of plain words. Each value gets its own folders, which enables
    partition pruning. A row and its replacement must match on both `id` and `section`. The maximum of each timestamp
    column in `marks` is recorded as a high watermark.
    """

    id: str | None = None
    order: Sequence[str] = ()
    section: str | None = None
    marks: Sequence[str] = ()

    @property
    def range_columns(self) -> list[str]:
        return [name for name in (self.section, self.id) if name]

    def extent(self) -> dict[str, Column]:
        """Return aggregates for the minimum ID (`low`), maximum ID (`high`) and distinct `sections`."""
        section_col = (
            F.col(self.section) if self.section else F.lit(None).cast("string")
        )
        id_col = to_layout_id(self.id) if self.id else F.lit(NULL_ID)
        return {
            "low": F.min(id_col),
            "high": F.max(id_col),
            "sections": F.collect_set(section_col),
        }

    def write(
        self,
        rows: DataFrame,
        root: str,
        batch: str,
        bounds: Sequence[int] = (),
        ranged: bool = False,
    ) -> tuple[list[Part], int]:
        """Write `rows` to the new folder `batch` under `root` and return the parts and row count.

        No file spans an ID boundary in `bounds`. If `ranged` is set, the rows are already partitioned by ID and are
        not shuffled again. Instead of using `bounds`, such rows may have a numeric `_stretch` column, whose values
        are written to separate files.
        """
        if ranged:
            return self._write_ranges(rows, root, batch, bounds)
        num_files = estimate_file_count(rows) if self.id else 1
        if num_files > 1 or bounds:
            # The row hash splits a skewed ID that has more rows than one file should hold.
            partitioned_df = rows.repartitionByRange(
                num_files, *self.range_columns, F.hash(*rows.columns)
            )
            return self._write_ranges(partitioned_df, root, batch, bounds)
        if self.id:
            rows = rows.coalesce(
                min(FILES_PER_PART, input_bytes(rows) // MIN_FILE_BYTES + 1)
            )
        return self._write_whole(rows, root, f"{batch}/_stretch=0")

    def _write_whole(
        self, rows: DataFrame, root: str, folder: str
    ) -> tuple[list[Part], int]:
        """Write rows that fit in one part without a shuffle, collecting statistics during the write."""
        partition_by = [self.section] if self.section else []
        output_df = (
            rows.sortWithinPartitions(*partition_by, *self.order)
            if self.order
            else rows
        )
        stats = write_measured(
            output_df, f"{root}/{folder}", partition_by, **self._measures()
        )
        paths = {
            value: f"{folder}/{self.section}={value}" for value in stats["sections"]
        } or {None: folder}
        fs = Files(rows.sparkSession, root)
        parts = [
            self._part(path, fs.size(f"{root}/{path}"), value, stats)
            for value, path in paths.items()
        ]
        return parts, stats["rows"]

    def _write_ranges(
        self, rows: DataFrame, root: str, batch: str, bounds: Sequence[int]
    ) -> tuple[list[Part], int]:
        partition_by = ["_stretch", *([self.section] if self.section else [])]
        if "_stretch" not in rows.columns:
            rows = rows.withColumn(
                "_stretch",
                (
                    bucket_index(to_layout_id(self.id), bounds, "bigint")
                    if bounds
                    else F.lit(0)
                ),
            )
        metrics = write_measured(
            rows.sortWithinPartitions(*partition_by, *self.order),
            f"{root}/{batch}",
            partition_by,
        )
        written_df = rows.sparkSession.read.schema(rows.schema).parquet(
            f"{root}/{batch}"
        )
        path_col = F.substring_index(
            "_metadata.file_path", "/", -1 - len(partition_by)
        ).alias("name")
        aggs = [expr.alias(name) for name, expr in self._measures().items()]
        stats = (
            written_df.groupBy(path_col, "_metadata.file_size")
            .agg(F.count("*").alias("rows"), *aggs)
            .collect()
        )
        parts = [
            self._part(
                f"{batch}/{file.name}",
                file.file_size,
                min(file.sections, default=None),
                file,
            )
            for file in stats
        ]
        return parts, metrics["rows"]

    def _measures(self) -> dict[str, Column]:
        return self.extent() | {name: F.max(name).cast("string") for name in self.marks}

    def _part(self, path: str, size: int, section: str | None, stats) -> Part:
        watermarks = {name: stats[name] for name in self.marks}
        return Part(
            path, size, stats["low"], stats["high"], section, watermarks, stats["rows"]
        )


def to_layout_id(column: str) -> Column:
    return F.coalesce(F.col(column).cast("bigint"), F.lit(NULL_ID))


def get_part_bytes(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.tillhouse.storage.partBytes", str(PART_BYTES)))


def estimate_file_count(rows: DataFrame) -> int:
    """Estimate how many ID ranges to split `rows` into, based on the size and row count of its inputs."""
    size = input_bytes(rows)
    target_bytes = get_part_bytes(rows.sparkSession)
    if size >= UNKNOWN_BYTES:
        return get_shuffle_partitions(rows)
    return (
        1
        if size < target_bytes / FILES_PER_PART
        else max(round(size / target_bytes), estimate_task_count(rows))
    )


def files_filled(rows: DataFrame) -> int:
    """Return the number of files needed for `rows`. Triggers a count unless the input is small.

    Use this when the rows may be a small fraction of their inputs, as new rows are.
    """
    spark = rows.sparkSession
    # A second file requires half the target row count, and a row is rarely smaller than two bytes.
    return (
        1
        if input_bytes(rows) < get_rows_per_task(spark)
        else get_task_count_for_rows(spark, rows.count())
    )


def in_ranges(rows: DataFrame, *columns: str) -> DataFrame:
    """Range-partition `rows` by `columns`, with one partition per estimated output file."""
    return rows.repartitionByRange(estimate_file_count(rows), *columns)


def find_parts_for_ids(parts: Sequence[Part], ids: DataFrame) -> list[Part]:
    """Return the parts whose ID range may contain any of `ids`, a single-column DataFrame.

    At most one row per part is collected to the driver.
    """
    if len(parts) <= 1:
        return list(parts)
    id_col = to_layout_id(*ids.columns)
    ids_by_bucket = ids.groupBy(
        bucket_index(id_col, sorted({part.low for part in parts}), "bigint").alias(
            "stretch"
        )
    )
    id_ranges = sorted(
        ids_by_bucket.agg(F.max(id_col), F.min(id_col)).drop("stretch").collect()
    )
    max_ids = [high for high, _ in id_ranges]
    min_ids = [*(low for _, low in id_ranges), math.inf]
    return [
        part for part in parts if min_ids[bisect_left(max_ids, part.low)] <= part.high
    ]


def should_write_separate_parts(affected: Sequence[Part], target_rows: int) -> bool:
    """Return whether to write changes as separate parts instead of rewriting the `affected` parts.

    True when those parts total more than `target_rows` rows and fewer than `MAX_OVERLAP` of them cover any one ID.
    """
    min_ids = sorted(part.low for part in affected)
    max_ids = sorted(part.high for part in affected)
    overlap = max(
        (
            num_started - bisect_left(max_ids, low)
            for num_started, low in enumerate(min_ids, 1)
        ),
        default=0,
    )
    return sum(part.rows for part in affected) > target_rows and overlap < MAX_OVERLAP


def select_parts_to_compact(
    affected: Sequence[Part],
    parts: Sequence[Part],
    target_bytes: int,
    target_rows: int = ROWS_PER_TASK,
) -> list[Part]:
    """Return the `affected` parts, plus any small parts worth compacting in the same write.

    A part is small if it is under a quarter of the target bytes and rows. A run of consecutive small parts is selected
    if it is adjacent to an affected part or has at least `MAX_SMALL_PARTS` parts.
    """
    required_paths = {part.path for part in affected}
    selected = []
    small_paths = {
        part.path
        for part in parts
        if part.bytes < target_bytes / 4 and part.rows < target_rows / 4
    }
    sorted_parts = sorted(parts, key=lambda part: (part.section or "", part.low))
    for eligible, group in groupby(
        sorted_parts,
        lambda part: part.path in required_paths or part.path in small_paths,
    ):
        group = list(group)
        if eligible and (
            len(group) >= MAX_SMALL_PARTS
            or any(part.path in required_paths for part in group)
        ):
            selected += group
    return selected
