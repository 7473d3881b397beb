"""Warehouse table models. Each model defines the full load and the incremental load of its table."""

from abc import ABC, abstractmethod
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.domain import DEFAULT_WATERMARK, Tables
from tillhouse.functions.dates import timestamp_literal
from tillhouse.operators.joins import filter_by_ids
from tillhouse.operators.skew import build_hot_key_condition
from tillhouse.plans import bronze, dimensions, snapshots
from tillhouse.sources import Sources
from tillhouse.sources.schemas import ORDER_ITEMS, ShopTable
from tillhouse.sources.shop import Arrivals, ShopExtracts
from tillhouse.storage.layout import (
    Layout,
    estimate_file_count,
    files_filled,
    in_ranges,
)
from tillhouse.storage.scratch import materialize
from tillhouse.storage.table import Table

LAYERS = ("snapshot", "bronze", "silver", "gold")

# Order lines have no primary key. A batch replaces the stored lines of the same order and product.
LINE_KEY = ("order_id", "product_id")


@dataclass(frozen=True)
class Run:
    """The context of a pipeline run: its sources, load timestamp and upstream table lookup."""

    sources: Sources
    at: datetime
    tables: Tables

    @property
    def label(self) -> str:
        """The run id, recorded with every write so that a retry can skip completed tables. Sorts chronologically."""
        return self.at.isoformat(timespec="microseconds")


class Model(ABC):
    name: str
    layer: str
    inputs: Sequence[str]

    @property
    def loaded_at(self) -> str:
        """The column that holds the timestamp of the run that last wrote a row."""
        return f"_{self.layer}_loaded_at"

    @property
    def layout(self) -> Layout:
        return Layout(marks=[self.loaded_at])

    def origin(self, run: Run, inputs: Sequence[Table]) -> list:
        """Return a fingerprint of the inputs. A change, such as a replaced input table, triggers a full rebuild."""
        return [table.generation for table in inputs]

    def first_notes(self, run: Run, inputs: Sequence[Table]) -> dict:
        """Return the metadata that a full load records for later incremental loads."""
        return {"corrected": _last_correction_run(inputs)}

    @abstractmethod
    def build(self, run: Run) -> DataFrame:
        """Build the full table."""

    def to_store(self, run: Run) -> tuple[DataFrame, bool]:
        """Return the full table and whether it is already range-partitioned by id."""
        return self.build(run), False

    def update(self, run: Run, table: Table, inputs: Sequence[Table]) -> int:
        """Load the table incrementally and return the number of rows written. A no-op for static tables."""
        return 0

    def stamped(self, df: DataFrame, run_time: datetime) -> DataFrame:
        return df.withColumn(self.loaded_at, timestamp_literal(run_time))

    def _newly_loaded(
        self, table: Table, inputs: Sequence[Table]
    ) -> dict[str, DataFrame]:
        """Return each input's rows loaded after the table's watermark, omitting inputs with no new rows."""
        column = f"_{LAYERS[LAYERS.index(self.layer) - 1]}_loaded_at"
        watermark = self._mark(table)
        named_inputs = zip(self.inputs, inputs, strict=True)
        return {
            name: source.read_after(column, watermark)
            for name, source in named_inputs
            if (source.mark(column) or watermark) > watermark
        }

    def _mark(self, table: Table) -> datetime:
        return table.mark(self.loaded_at) or DEFAULT_WATERMARK


class Snapshot(Model):
    """The SCD Type 2 history of a shop table. A run compares only new extracts with the open versions of their ids.

    Late-arriving extracts (at or before the latest `valid_from`) trigger a replay of their ids from that point.
    """

    layer = "snapshot"

    def __init__(self, source: ShopTable):
        self.name = f"snapshot_{source.name}"
        self.inputs = ()
        self.source = source
        self.key = (source.key, "valid_from")

    @property
    def layout(self) -> Layout:
        return Layout(self.source.key, self.key, marks=[self.loaded_at, "valid_from"])

    def first_notes(self, run: Run, inputs: Sequence[Table]) -> dict:
        return {"receipt": run.sources.shop.arrivals(self.source).receipt}

    def build(self, run: Run) -> DataFrame:
        return self.stamped(
            snapshots.build_versions(
                self.source, run.sources.shop.extracts(self.source)
            ),
            run.at,
        )

    def to_store(self, run: Run) -> tuple[DataFrame, bool]:
        extracts = run.sources.shop.extracts(self.source)
        range_partitioned = _should_range_partition([extracts], [self.source.key])
        df = in_ranges(extracts, self.source.key) if range_partitioned else extracts
        return (
            self.stamped(
                snapshots.build_versions(self.source, df, skewed_like=extracts), run.at
            ),
            range_partitioned,
        )

    def update(self, run: Run, table: Table, inputs: Sequence[Table]) -> int:
        watermark = table.mark("valid_from")
        arrivals = run.sources.shop.arrivals(
            self.source, table.notes["receipt"], watermark
        )
        replay_start = _get_replay_start(arrivals)
        metadata = {"run": run.label, "receipt": arrivals.receipt}
        # Some extracts after the watermark may have been processed already. They changed nothing, so rereading is safe.
        extracts = run.sources.shop.extracts(self.source, after=watermark)
        ids = extracts.select(self.source.key)
        # Extra ids produce no changes, and filtering them out for a large batch would cost another shuffle.
        stored = (
            table.read_around(ids).dropna(subset=ids.columns)
            if files_filled(ids) > 1
            else table.read(only=ids)
        )
        changed = self.stamped(
            snapshots.get_changed_versions(self.source, stored, extracts), run.at
        )
        if replay_start is None:
            return table.upsert(changed, self.key, **metadata)
        return table.upsert(changed, self.key) + self._correct(
            run, table, arrivals.late, replay_start, metadata
        )

    def _correct(
        self,
        run: Run,
        table: Table,
        late_extracts: DataFrame,
        replay_start: datetime,
        metadata: dict,
    ) -> int:
        """Upsert the versions that late extracts add or whose validity they change, and delete redundant ones."""
        ids = late_extracts.select(self.source.key)
        stored = table.read(only=ids)
        extracts = filter_by_ids(
            run.sources.shop.extracts(self.source, after=replay_start), ids
        )
        replayed = materialize(
            snapshots.replayed_versions(self.source, stored, extracts, replay_start)
        )
        changed = self.stamped(replayed.subtract(stored.drop(self.loaded_at)), run.at)
        deleted = stored.filter(
            F.col("valid_from") > timestamp_literal(replay_start)
        ).join(replayed, list(self.key), "left_anti")
        return table.upsert(changed, self.key, deleted, corrected=run.label, **metadata)


class BronzeVersions(Model):
    """A copy of a snapshot. Each run loads the rows written since the last load, including newly closed versions."""

    layer = "bronze"

    def __init__(self, source: ShopTable):
        self.name = f"bronze_{source.name}"
        self.inputs = (f"snapshot_{source.name}",)
        self.source = source

    @property
    def layout(self) -> Layout:
        return Layout(self.source.key, ["scd_id"], marks=[self.loaded_at])

    def build(self, run: Run) -> DataFrame:
        return bronze.build_shop_bronze(self.source, run.tables[self.inputs[0]], run.at)

    def update(self, run: Run, table: Table, inputs: Sequence[Table]) -> int:
        batch = self._newly_loaded(table, inputs).get(self.inputs[0])
        if batch is None:
            return 0
        correction_run = _last_correction_run(inputs)
        deleted = None
        if correction_run != table.notes["corrected"]:
            ids = batch.select(self.source.key)
            deleted = table.read(only=ids).join(
                inputs[0].read(only=ids), "scd_id", "left_anti"
            )
        if (num_files := files_filled(batch)) > 1:
            batch = batch.repartitionByRange(num_files, self.source.key, "valid_from")
        df = bronze.build_shop_bronze(self.source, batch, run.at)
        return table.upsert(
            df,
            ["scd_id"],
            deleted,
            ranged=num_files > 1,
            run=run.label,
            corrected=correction_run,
        )


class BronzeCurrent(Model):
    """The current state of a shop table. A run reads only the rows whose `updated_at` is after the last load.

    A row that arrives with an older or null `updated_at` is missed until the next full refresh.
    """

    layer = "bronze"

    def __init__(self, source: ShopTable):
        self.name = f"bronze_{source.name}"
        self.inputs = ()
        self.source = source

    @property
    def layout(self) -> Layout:
        key = (self.source.key,) if self.source.key else LINE_KEY
        return Layout(key[0], key, marks=[self.loaded_at])

    def build(self, run: Run) -> DataFrame:
        return bronze.build_shop_bronze(
            self.source, run.sources.shop.current(self.source), run.at
        )

    def update(self, run: Run, table: Table, inputs: Sequence[Table]) -> int:
        changed = run.sources.shop.current(self.source, updated_after=self._mark(table))
        df = bronze.build_shop_bronze(self.source, changed, run.at)
        if self.source.key is None:
            return table.replace_groups(df, LINE_KEY, run=run.label)
        return table.upsert(df, (self.source.key,), run=run.label)


class BronzeLineLog(Model):
    """An append-only log of every extracted order line, with `extracted_at` as its watermark.

    The watermark is committed together with the lines, so retries are idempotent. If lines arrive at or before the
    watermark, the extracts from the earliest of them onward are compared with the log and missing lines are appended.
    """

    name, layer, inputs = "bronze_order_line_log", "bronze", ()
    layout = Layout(order=["extracted_at"], marks=["_bronze_loaded_at", "extracted_at"])

    def first_notes(self, run: Run, inputs: Sequence[Table]) -> dict:
        return {"receipt": self._shop(run).arrivals(ORDER_ITEMS).receipt}

    def build(self, run: Run) -> DataFrame:
        return self._logged(self._shop(run).extracts(ORDER_ITEMS), run)

    def update(self, run: Run, table: Table, inputs: Sequence[Table]) -> int:
        shop = self._shop(run)
        watermark = table.mark("extracted_at")
        arrivals = shop.arrivals(ORDER_ITEMS, table.notes["receipt"], watermark)
        replay_start = _get_replay_start(arrivals)
        lines = shop.extracts(ORDER_ITEMS, after=replay_start or watermark).drop(
            "updated_at"
        )
        if replay_start is not None:
            lines = lines.exceptAll(
                table.read_after("extracted_at", replay_start).select(lines.columns)
            )
        return table.append(
            self._logged(lines, run), run=run.label, receipt=arrivals.receipt
        )

    def _logged(self, lines: DataFrame, run: Run) -> DataFrame:
        return bronze.build_shop_bronze(ORDER_ITEMS, lines, run.at, "extracted_at")

    def _shop(self, run: Run) -> ShopExtracts:
        if not isinstance(run.sources.shop, ShopExtracts):
            raise ValueError(
                f"{self.name} needs landed extracts; a database delivers all lines anew at every poll"
            )
        return run.sources.shop


class BronzeGrocery(Model):
    """A static grocery dataset, overwritten when its source files change or on a full refresh."""

    layer = "bronze"

    def __init__(self, data_set: str):
        self.name = f"bronze_grocery_{data_set}"
        self.inputs = ()
        self.data_set = data_set

    def origin(self, run: Run, inputs: Sequence[Table]) -> list:
        return [run.sources.grocery.fingerprint(self.data_set)]

    def build(self, run: Run) -> DataFrame:
        return bronze.build_grocery_bronze(
            run.sources.grocery.read(self.data_set), run.at
        )


class Calendar(Model):
    name, layer, inputs = "dim_date", "silver", ()
    layout = Layout(order=["date_id"], marks=["_silver_loaded_at"])

    def build(self, run: Run) -> DataFrame:
        return self.stamped(dimensions.build_calendar(run.sources.spark), run.at)


@dataclass(frozen=True)
class Silver(Model):
    """A dimension or fact table, upserted by `key` from newly loaded bronze rows.

    If the output also depends on other bronze rows, `widen` takes the new rows and all tables and adds those needed.
    Files are range-partitioned by the natural key of `entity`, sorted by `order_by` (default: `key`), and split by
    source system.
    """

    name: str
    plan: Callable[..., DataFrame]
    inputs: Sequence[str]
    key: Sequence[str]
    entity: str
    order_by: Sequence[str] = ()
    widen: Callable[[dict[str, DataFrame], Tables], dict[str, DataFrame]] | None = None
    layer = "silver"

    @property
    def layout(self) -> Layout:
        partition_column = (
            "_source_system" if any("grocery" in name for name in self.inputs) else None
        )
        return Layout(
            f"natural_{self.entity}_id",
            self.order_by or self.key,
            partition_column,
            [self.loaded_at],
        )

    def build(self, run: Run) -> DataFrame:
        return self.stamped(
            self.plan(*(run.tables[name] for name in self.inputs)), run.at
        )

    def update(self, run: Run, table: Table, inputs: Sequence[Table]) -> int:
        batches = self._newly_loaded(table, inputs)
        if not batches:
            return 0
        if self.widen:
            batches = self.widen(batches, run.tables)
        named_inputs = zip(self.inputs, inputs, strict=True)
        changed, range_partitioned = self._changes(
            [
                batches[name] if name in batches else source.read_nothing()
                for name, source in named_inputs
            ]
        )
        return self._store(
            self.stamped(changed, run.at),
            range_partitioned,
            table,
            inputs,
            run=run.label,
        )

    def _changes(self, batches: Sequence[DataFrame]) -> tuple[DataFrame, bool]:
        """Return the rows to upsert, given one batch per input, and whether they are range-partitioned by id."""
        return self.plan(*batches), False

    def _store(
        self,
        df: DataFrame,
        range_partitioned: bool,
        table: Table,
        inputs: Sequence[Table],
        **metadata,
    ) -> int:
        return table.upsert(df, self.key, ranged=range_partitioned, **metadata)


class ItemFact(Silver):
    """A fact table with one row per order and product. One shuffle serves both aggregation and file partitioning."""

    def to_store(self, run: Run) -> tuple[DataFrame, bool]:
        inputs = [run.tables[name] for name in self.inputs]
        if not _should_range_partition(inputs, LINE_KEY):
            return super().to_store(run)
        return self.stamped(self.plan(*inputs, partitioned=in_ranges), run.at), True

    def _changes(self, batches: Sequence[DataFrame]) -> tuple[DataFrame, bool]:
        num_files = max(map(files_filled, batches))
        if num_files == 1 or any(
            build_hot_key_condition(df, LINE_KEY) is not None for df in batches
        ):
            return super()._changes(batches)
        return (
            self.plan(
                *batches,
                partitioned=lambda df, *key: df.repartitionByRange(num_files, *key),
            ),
            True,
        )


class VersionFact(Silver):
    """A fact table derived row by row from SCD versions. Shuffles its inputs before hashed keys inflate row size."""

    def to_store(self, run: Run) -> tuple[DataFrame, bool]:
        inputs = [run.tables[name] for name in self.inputs]
        if all(estimate_file_count(df) == 1 for df in inputs):
            return super().to_store(run)
        return (
            self.stamped(
                self.plan(*(in_ranges(df, *self._order(df)) for df in inputs)), run.at
            ),
            True,
        )

    def _changes(self, batches: Sequence[DataFrame]) -> tuple[DataFrame, bool]:
        num_files = max(map(files_filled, batches))
        if num_files == 1:
            return super()._changes(batches)
        return (
            self.plan(
                *(df.repartitionByRange(num_files, *self._order(df)) for df in batches)
            ),
            True,
        )

    def _order(self, df: DataFrame) -> list[str]:
        return [
            column
            for column in (f"{self.entity}_id", "valid_from")
            if column in df.columns
        ]


class EventLog(VersionFact):
    """A fact table with one row per version. Deletes caused by late-arriving extracts propagate from bronze."""

    def _store(
        self,
        df: DataFrame,
        range_partitioned: bool,
        table: Table,
        inputs: Sequence[Table],
        **metadata,
    ) -> int:
        (bronze_table,), correction_run, deleted = (
            inputs,
            _last_correction_run(inputs),
            None,
        )
        if correction_run != table.notes["corrected"]:
            ids = df.select(self.layout.id)
            valid_versions = self.plan(
                bronze_table.read(only=ids.toDF(bronze_table.layout.id))
            )
            deleted = table.read(only=ids).join(
                valid_versions, list(self.key), "left_anti"
            )
        return table.upsert(
            df,
            self.key,
            deleted,
            range_partitioned,
            corrected=correction_run,
            **metadata,
        )


@dataclass(frozen=True)
class Gold(Model):
    """A data mart, overwritten on every run and sorted to enable data skipping.

    `plan` receives the inputs, then the extracts of the shop tables in `extracts`. If `dated` is set, it also
    receives the run date as `today`.
    """

    name: str
    plan: Callable[..., DataFrame]
    inputs: Sequence[str]
    order_by: Sequence[str] = ()
    dated: bool = False
    extracts: Sequence[ShopTable] = ()
    layer = "gold"

    @property
    def layout(self) -> Layout:
        return Layout(order=self.order_by, marks=[self.loaded_at])

    def build(self, run: Run) -> DataFrame:
        date_kwargs = {"today": run.at.date()} if self.dated else {}
        inputs = [
            *(run.tables[name] for name in self.inputs),
            *map(run.sources.shop.extracts, self.extracts),
        ]
        df = self.stamped(self.plan(*inputs, **date_kwargs), run.at)
        return df.orderBy(*self.order_by) if self.order_by else df

    def update(self, run: Run, table: Table, inputs: Sequence[Table]) -> int:
        return table.replace(
            self.build(run), run=run.label, origin=self.origin(run, inputs)
        )


def _should_range_partition(inputs: Sequence[DataFrame], key: Sequence[str]) -> bool:
    """Return whether any input needs multiple files and none has a hot key too large for a single file."""
    return any(estimate_file_count(df) > 1 for df in inputs) and all(
        build_hot_key_condition(df, key) is None for df in inputs
    )


def _get_replay_start(arrivals: Arrivals) -> datetime | None:
    """Return the timestamp one microsecond before the earliest late extract, or None if none is late."""
    earliest = (
        None
        if arrivals.late is None
        else arrivals.late.agg(F.min("extracted_at")).first()[0]
    )
    return earliest and earliest - timedelta(microseconds=1)


def _last_correction_run(tables: Sequence[Table]) -> str:
    """Return the id of the last run in which late extracts may have deleted versions from any of the tables."""
    return max((table.notes.get("corrected", "") for table in tables), default="")
