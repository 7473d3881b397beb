"""Parquet table with upserts, atomic overwrites and snapshot isolation for readers.

Plain Parquet has no MERGE and no atomic overwrite, so every write goes to a new batch directory, whose files become
visible once a small manifest listing them is committed:

    <table>/batches/_batch=<time>/.../*.parquet
    <table>/manifests/0000000/007.json

Upserts are copy-on-write and rewrite only the files that may contain their ids, so a read is always a plain scan.
Files are immutable: a partial write is never visible, and existing DataFrames stay valid until their files are
deleted. Only one writer at a time is supported.

If the affected files contain many rows, they are not shuffled with the changes. The changes are written to separate
files, and only files that may contain outdated rows are rewritten. Once several overlap, the next upsert compacts them.
"""

import json
import time
from collections.abc import Callable, Collection, Iterator, Sequence
from dataclasses import asdict, dataclass, field, replace
from datetime import datetime, timedelta
from functools import partial
from pathlib import PurePosixPath

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillhouse.functions.dates import timestamp_literal
from tillhouse.functions.keys import null_safe_equal
from tillhouse.operators.joins import fits_broadcast, filter_by_ids, skew_aware_join
from tillhouse.operators.sets import create_empty_df
from tillhouse.operators.skew import get_rows_per_task
from tillhouse.storage.files import ReleasedFileTracker
from tillhouse.storage.layout import (
    Layout,
    Part,
    to_layout_id,
    estimate_file_count,
    get_part_bytes,
    find_parts_for_ids,
    select_parts_to_compact,
    should_write_separate_parts,
)
from tillhouse.storage.scratch import create_scratch_folder, materialize_in


class TableNotFoundError(KeyError):
    """Raised when the table was never written or has been dropped."""


@dataclass(frozen=True)
class Manifest:
    """Metadata for one table snapshot. `published` is the commit time in nanoseconds since the Unix epoch."""

    number: int = 0
    published: int = 0
    generation: int = 0
    schema: dict | None = None
    parts: Sequence[Part] = ()
    notes: dict = field(default_factory=dict)


class Table:
    """A snapshot of the table at `path`, as of this instance's creation or its last write.

    Every write returns its input row count. Extra keyword arguments (`notes`) are metadata committed atomically with
    the rows. Written and replaced paths are tracked in `files`, so its owner can reclaim the storage.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        layout: Layout | None = None,
        files: ReleasedFileTracker | None = None,
    ):
        self.spark = spark
        self.path = path
        self.layout = layout or Layout()
        self._files = files or ReleasedFileTracker(spark, path)
        self._batches = f"{path}/batches"
        self._manifest = self._newest_manifest()

    @property
    def exists(self) -> bool:
        return self._manifest.schema is not None

    @property
    def generation(self) -> int:
        """The number of times the table has been overwritten or dropped."""
        return self._manifest.generation

    @property
    def notes(self) -> dict:
        return self._manifest.notes

    def mark(self, column: str) -> datetime | None:
        """Return the high watermark (maximum value written) of `column`, or None if the table is empty."""
        return _max_watermark(self._manifest.parts, column)

    def read(self, only: DataFrame | None = None) -> DataFrame:
        """Read the table, optionally filtering to the ids in `only` and skipping files that cannot contain them."""
        return (
            self._scan(self._manifest.parts)
            if only is None
            else filter_by_ids(self.read_around(only), only)
        )

    def read_around(self, ids: DataFrame) -> DataFrame:
        """Read all rows from the files that may contain any of the given ids."""
        if ids.columns != [self.layout.id]:
            raise ValueError(f"{self.path} is not laid out by {', '.join(ids.columns)}")
        return self._scan(find_parts_for_ids(self._manifest.parts, ids))

    def read_after(self, column: str, watermark: datetime) -> DataFrame:
        """Read rows where `column` is strictly after `watermark`, skipping files with no such rows."""
        newer_parts = [
            part
            for part in self._manifest.parts
            if (_max_watermark([part], column) or watermark) > watermark
        ]
        return self._scan(newer_parts).filter(
            F.col(column) > timestamp_literal(watermark)
        )

    def read_nothing(self) -> DataFrame:
        """Return an empty DataFrame with the table's schema."""
        return self._scan([])

    def read_with_places(self) -> DataFrame:
        """Read the table, adding each row's file path (`_file`) and row index within that file (`_place`)."""
        if not self._manifest.parts:
            return self.read_nothing().withColumns(
                {"_file": F.lit(""), "_place": F.lit(0)}
            )
        metadata_columns = {
            "_file": F.col("_metadata.file_path"),
            "_place": F.col("_metadata.row_index"),
        }
        return self.read().withColumns(metadata_columns)

    def replace(self, rows: DataFrame, ranged: bool = False, **notes) -> int:
        """Overwrite the table with `rows`. If `ranged` (range-partitioned by id), write one file per partition."""
        parts, row_count = self._write(rows, ranged=ranged)
        self._publish(
            Manifest(
                generation=self.generation + 1,
                schema=rows.schema.jsonValue(),
                parts=parts,
            ),
            notes,
        )
        return row_count

    def append(self, rows: DataFrame, **notes) -> int:
        return self._merge(rows, None, notes)

    def upsert(
        self,
        rows: DataFrame,
        key: Sequence[str],
        deleted: DataFrame | None = None,
        ranged: bool = False,
        **notes,
    ) -> int:
        """Update or insert one row per key and remove the rows in `deleted`. Key matching is null-safe.

        If `ranged` (range-partitioned by id), each partition is written as a new file, without compaction.
        """
        if not (ranged and self.exists):
            return self._merge(
                rows, partial(_exclude_changed_keys, key=key), notes, deleted, key
            )
        self._require_same_columns(rows)
        new_parts, row_count = self._write(rows, ranged=True)
        self._publish(
            replace(self._manifest, parts=self._parts_with(new_parts, key, deleted)),
            notes,
        )
        return row_count

    def replace_groups(self, rows: DataFrame, key: Sequence[str], **notes) -> int:
        """Delete all existing rows whose key appears in `rows`, then insert `rows`. Null keys never match."""

        def exclude_changed_groups(stored: DataFrame, changes: DataFrame) -> DataFrame:
            changed_keys = (
                changes.select(*key).distinct().withColumn("_changed", F.lit(True))
            )
            return (
                skew_aware_join(stored, changed_keys, key, "left")
                .filter("_changed IS NULL")
                .drop("_changed")
            )

        return self._merge(rows, exclude_changed_groups, notes)

    def drop(self) -> None:
        """Drop the table if it exists. Its files are kept for active readers."""
        if self.exists:
            self._publish(Manifest(generation=self.generation + 1), {})

    def unused_paths(self, retention: timedelta) -> list[str]:
        """List paths that no snapshot has referenced within the `retention` period, for a cleanup job to delete."""
        cutoff_ns = time.time_ns() - int(retention.total_seconds() * 1e9)
        referenced_paths = set()
        manifest_paths = [
            f"{folder}/{name}"
            for folder in self._manifest_folders()
            for name in self._files.names(folder)
        ]
        while manifest_paths:
            manifest = self._read_manifest(manifest_paths.pop())
            referenced_paths.update(PurePosixPath(part.path) for part in manifest.parts)
            if manifest.published <= cutoff_ns:
                break
        parent_folders = {
            folder for path in referenced_paths for folder in path.parents
        }

        def find_unreferenced(path: PurePosixPath) -> Iterator[str]:
            if path in parent_folders:
                for name in self._files.names(f"{self._batches}/{path}"):
                    yield from find_unreferenced(path / name)
            elif path not in referenced_paths and path.name != "_SUCCESS":
                yield f"{self._batches}/{path}"

        # Skip batches newer than the cutoff, which may belong to a write in progress.
        batches = [name.partition("=") for name in self._files.names(self._batches)]
        expired = [
            PurePosixPath(f"_batch={ts}")
            for prefix, _, ts in batches
            if prefix == "_batch" and int(ts) <= cutoff_ns
        ]
        return [
            *manifest_paths,
            *(path for batch in expired for path in find_unreferenced(batch)),
        ]

    def _merge(
        self,
        rows: DataFrame,
        exclude_changed: Callable[[DataFrame, DataFrame], DataFrame] | None,
        notes: dict,
        deleted: DataFrame | None = None,
        key: Sequence[str] = (),
    ) -> int:
        """Rewrite the affected parts with `rows` plus the existing rows that `exclude_changed` returns.

        If rows have a unique `key` and span multiple files, the range-partitioning shuffle also resolves the upsert.
        """
        if not self.exists:
            return self.replace(rows, **notes)
        self._require_same_columns(rows)
        changes = rows.withColumn("_stays", F.lit(True))
        if deleted is not None:
            changes = changes.unionByName(deleted.withColumn("_stays", F.lit(False)))
        with create_scratch_folder(self.spark, "changes") as folder:
            changes, stats = materialize_in(
                folder, changes, added=F.count_if("_stays"), **self.layout.extent()
            )
            parts = (
                self._merged_parts(changes, stats, exclude_changed, key)
                if stats["rows"]
                else self._manifest.parts
            )
        if stats["rows"] or self.notes | notes != self.notes:
            self._publish(replace(self._manifest, parts=parts), notes)
        return stats["added"]

    def _merged_parts(
        self,
        changes: DataFrame,
        stats: dict,
        exclude_changed: Callable | None,
        key: Sequence[str],
    ) -> list[Part]:
        candidates = self._parts_in(stats["sections"])
        affected = [
            part
            for part in candidates
            if exclude_changed
            and part.low <= stats["high"]
            and stats["low"] <= part.high
        ]
        if self.layout.id:
            affected = find_parts_for_ids(affected, changes.select(self.layout.id))
        rows = changes.filter("_stays").drop("_stays")
        boundaries = []
        num_files = 1
        if (
            key
            and self.layout.id
            and should_write_separate_parts(affected, get_rows_per_task(self.spark))
        ):
            return self._parts_with(
                self._write(rows)[0], key, changes.filter("NOT _stays").drop("_stays")
            )
        to_compact = select_parts_to_compact(
            affected,
            candidates,
            get_part_bytes(self.spark),
            get_rows_per_task(self.spark),
        )
        to_rewrite = {part.path: part for part in to_compact}
        if to_rewrite:
            stored = self._scan(list(to_rewrite.values()))
            combined = changes.unionByName(stored, allowMissingColumns=True)
            if (
                key
                and self.layout.id
                and (num_files := estimate_file_count(combined)) > 1
            ):
                rows = self._upserted_in_ranges(combined, key, num_files)
            else:
                rows = rows.unionByName(
                    exclude_changed(stored, changes) if exclude_changed else stored
                )
        if self.layout.id and exclude_changed:
            # Split at the retained parts: a file spanning their id ranges would be affected by every write to them.
            min_id = min([stats["low"], *(part.low for part in to_rewrite.values())])
            max_id = max([stats["high"], *(part.high for part in to_rewrite.values())])
            boundaries = sorted(
                {
                    part.low
                    for part in candidates
                    if part.path not in to_rewrite and min_id < part.low < max_id
                }
            )
        new_parts, _ = self._write(rows, boundaries, ranged=num_files > 1)
        return [
            part for part in self._manifest.parts if part.path not in to_rewrite
        ] + new_parts

    def _upserted_in_ranges(
        self, rows: DataFrame, key: Sequence[str], files: int
    ) -> DataFrame:
        """Apply the changes in `rows` to its existing rows (null `_stays`), in `files` range partitions by id."""
        columns = list(dict.fromkeys([*self.layout.range_columns, *key]))
        # Put the id first so that most sort comparisons are numeric.
        key_window = Window.partitionBy(*dict.fromkeys([self.layout.id, *columns]))
        should_keep = F.coalesce("_stays", F.count("_stays").over(key_window) == 0)
        return (
            rows.repartitionByRange(files, *columns)
            .withColumn("_stays", should_keep)
            .filter("_stays")
            .drop("_stays")
        )

    def _parts_with(
        self, new_parts: Sequence[Part], key: Sequence[str], deleted: DataFrame | None
    ) -> list[Part]:
        """Remove upserted and `deleted` keys from the existing parts, and return those parts plus `new_parts`."""
        parts = self._manifest.parts
        with create_scratch_folder(self.spark, "changes") as folder:
            outdated = self._of_stored_ids(new_parts, folder)
            if deleted is not None:
                outdated = outdated.unionByName(deleted)
            outdated = outdated.select(
                *dict.fromkeys([*self.layout.range_columns, *key])
            )
            outdated, stats = materialize_in(folder, outdated, **self.layout.extent())
            candidates = self._parts_in(stats["sections"]) if stats["rows"] else []
            if affected := find_parts_for_ids(
                candidates, outdated.select(self.layout.id)
            ):
                paths = {part.path for part in affected}
                parts = [
                    part for part in parts if part.path not in paths
                ] + self._without(affected, outdated, key)
        return [*parts, *new_parts]

    def _of_stored_ids(self, new_parts: Sequence[Part], folder: str) -> DataFrame:
        """Return the rows in `new_parts` whose id already exists in the table. Only ids are shuffled to find them."""
        rows = self._scan(new_parts)
        layout_id = to_layout_id(self.layout.id).alias("_id")
        candidates = find_parts_for_ids(
            self._parts_in({part.section for part in new_parts}),
            rows.select(self.layout.id),
        )
        ids = rows.select(layout_id, F.lit(True).alias("new")).union(
            self._scan(candidates).select(layout_id, F.lit(False))
        )
        matched_ids = (
            ids.groupBy("_id")
            .agg((F.min("new") != F.max("new")).alias("shared"))
            .filter("shared")
        )
        return filter_by_ids(
            rows.select("*", layout_id),
            materialize_in(folder, matched_ids.select("_id"))[0],
        ).drop("_id")

    def _without(
        self, parts: Sequence[Part], outdated: DataFrame, key: Sequence[str]
    ) -> list[Part]:
        """Rewrite `parts` without the `outdated` keys, file by file with no shuffle if the keys can be broadcast."""
        stored, boundaries = self._scan(parts), []
        if fits_broadcast(outdated):
            with_file_hash = stored.withColumn(
                "_stretch", F.hash("_metadata.file_path")
            )
            retained_rows = _exclude_changed_keys(
                with_file_hash, F.broadcast(outdated), key
            )
        else:
            combined = stored.unionByName(
                outdated.withColumn("_stays", F.lit(False)), allowMissingColumns=True
            )
            retained_rows = self._upserted_in_ranges(
                combined, key, estimate_file_count(combined)
            )
            paths = {part.path for part in parts}
            candidates = self._parts_in({part.section for part in parts})
            boundaries = sorted(
                {part.low for part in candidates if part.path not in paths}
            )
        return self._write(retained_rows, boundaries, ranged=True)[0]

    def _parts_in(self, partitions: Collection[str | None]) -> list[Part]:
        return [
            part for part in self._manifest.parts if part.section in (None, *partitions)
        ]

    def _require_same_columns(self, rows: DataFrame) -> None:
        expected_schema = StructType.fromJson(self._manifest.schema).simpleString()
        actual_schema = rows.schema.simpleString()
        if expected_schema != actual_schema:
            raise ValueError(
                f"{self.path} holds {expected_schema}; replace it to store {actual_schema}"
            )

    def _write(
        self, rows: DataFrame, boundaries: Sequence[int] = (), ranged: bool = False
    ) -> tuple[list[Part], int]:
        parts, row_count = self.layout.write(
            rows, self._batches, f"_batch={time.time_ns()}", boundaries, ranged
        )
        self._files.record(self._storage(parts))
        if not row_count:
            self._files.release(self._storage(parts))
        return (parts if row_count else []), row_count

    def _scan(self, parts: Sequence[Part]) -> DataFrame:
        if not self.exists:
            raise TableNotFoundError(self.path)
        schema = StructType.fromJson(self._manifest.schema)
        if not parts:
            return create_empty_df(self.spark, schema)
        reader = self.spark.read.schema(schema).option("basePath", self._batches)
        return reader.parquet(
            *(f"{self._batches}/{part.path}" for part in parts)
        ).select(schema.names)

    def _storage(self, parts: Sequence[Part]) -> set[str]:
        """Return the paths of `parts` and their batch directories."""
        return {
            f"{self._batches}/{path}"
            for part in parts
            for path in (part.path, part.path.partition("/")[0])
        }

    def _manifest_path(self, version: int) -> str:
        """Return a manifest's path. Each directory holds up to 1,000, so finding the latest avoids a large listing."""
        return f"{self.path}/manifests/{version // 1000:07d}/{version % 1000:03d}.json"

    def _manifest_folders(self) -> list[str]:
        return [
            f"{self.path}/manifests/{name}"
            for name in self._files.names(f"{self.path}/manifests")
        ]

    def _newest_manifest(self) -> Manifest:
        for folder in reversed(self._manifest_folders()):
            if name := self._files.last_name(folder):
                return self._read_manifest(f"{folder}/{name}")
        return Manifest()

    def _read_manifest(self, path: str) -> Manifest:
        payload = json.loads(self._files.read_text(path))
        return Manifest(
            **payload | {"parts": [Part(**part) for part in payload["parts"]]}
        )

    def _publish(self, manifest: Manifest, notes: dict) -> None:
        """Commit `manifest` as the next version. Raise FileExistsError if a concurrent writer committed first."""
        previous = self._manifest
        version = self._manifest.number + 1
        manifest = replace(
            manifest,
            number=version,
            published=time.time_ns(),
            notes=manifest.notes | notes,
        )
        self._files.publish_text(
            self._manifest_path(version), json.dumps(asdict(manifest)), self._batches
        )
        self._manifest = manifest
        self._files.record([self._manifest_path(version)])
        replaced_paths = self._storage(previous.parts) - self._storage(manifest.parts)
        self._files.release([self._manifest_path(previous.number), *replaced_paths])


def _exclude_changed_keys(
    stored: DataFrame, changes: DataFrame, key: Sequence[str]
) -> DataFrame:
    key_aliases = [f"_changed_{name}" for name in key]
    return stored.join(
        changes.select(*key).toDF(*key_aliases),
        null_safe_equal(key, key_aliases),
        "left_anti",
    )


def _max_watermark(parts: Sequence[Part], column: str) -> datetime | None:
    return max(
        (
            datetime.fromisoformat(part.marks[column])
            for part in parts
            if part.marks[column]
        ),
        default=None,
    )
