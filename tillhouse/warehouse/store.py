"""File-based warehouse storage and load orchestration."""

import logging
from collections import Counter
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from dataclasses import replace
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.concurrency import run_concurrently
from tillhouse.domain import CALENDAR_END, CALENDAR_START
from tillhouse.plans import dimensions, marts, snapshots
from tillhouse.sources import Sources
from tillhouse.sources.shop import LiveShop, SinglePoll
from tillhouse.storage.files import ReleasedFileTracker
from tillhouse.storage.scratch import create_scratch_folder
from tillhouse.storage.table import Table
from tillhouse.warehouse.catalog import (
    MODELS,
    SCHEDULED_MODELS,
    SNAPSHOT_MODELS,
    names,
    include_upstream,
)
from tillhouse.warehouse.models import LAYERS, Model, Run
from tillhouse.warehouse.preview import Preview

log = logging.getLogger(__name__)


class RunOutOfOrder(ValueError):
    """Raised when a run's timestamp precedes the last run's, so watermark filters would skip its new rows."""


class Warehouse:
    """The tables stored under `<location>/<layer>/<name>`. Use `warehouse[name]` to read one."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.location = location.rstrip("/")
        self._files = ReleasedFileTracker(spark, location)

    @classmethod
    def temporary(cls, spark: SparkSession) -> "Warehouse":
        """Create an empty warehouse that lasts until the application ends."""
        return cls(spark, create_scratch_folder(spark, "warehouse").path)

    @classmethod
    @contextmanager
    def on_trial(cls, spark: SparkSession) -> Iterator["Warehouse"]:
        """Yield an empty warehouse that is deleted on context exit. Useful when only a small summary is needed."""
        with create_scratch_folder(spark, "warehouse") as location:
            yield cls(spark, location)

    def __getitem__(self, name: str) -> DataFrame:
        return self.table(name).read()

    def table(self, name: str) -> Table:
        model = MODELS[name]
        return Table(
            self.spark,
            f"{self.location}/{model.layer}/{name}",
            model.layout,
            self._files,
        )

    def stored(self) -> dict[str, Table]:
        """Return the tables that have been loaded, keyed by name."""
        return {name: table for name in MODELS if (table := self.table(name)).exists}

    def create_views(self) -> None:
        """Register the current version of each stored table as a temporary view of the same name."""
        for name, table in self.stored().items():
            table.read().createOrReplaceTempView(name)

    def run(
        self,
        sources: Sources,
        run_time: datetime,
        tables: Iterable[str] | None = None,
        rebuild: bool = False,
    ) -> dict[str, int]:
        """Load `tables` (default: all scheduled) and their upstream tables, and return the rows written per table.

        Missing tables are loaded in full, existing ones incrementally from their watermark. Each layer starts after
        the previous one succeeds. To resume an interrupted run, retry it with the same `run_time`: completed tables
        are skipped. `rebuild` ignores watermarks and overwrites every table except the snapshots, which hold the
        history. A `run_time` before the last run's raises `RunOutOfOrder` without changing anything.
        """
        selected = include_upstream(
            names(SCHEDULED_MODELS) if tables is None else tables
        )
        run = Run(sources, run_time, self)
        self._require_order(run, selected)
        return self._load_layers(selected, run, rebuild)

    def rewind(self, sources: Sources, run_time: datetime) -> dict[str, int]:
        """Recover from a run whose timestamp was set too late, preserving history.

        Snapshot load timestamps are reset to `run_time`. Versions from a live shop use the run timestamp as
        `valid_from`, so later ones are also moved back to `run_time`. All other stored tables are then rebuilt.
        """
        stored_tables = self.stored()
        for model in SNAPSHOT_MODELS:
            if table := stored_tables.get(model.name):
                is_live = isinstance(sources.shop, LiveShop)
                history = (
                    snapshots.collapse_versions_after(
                        model.source, table.read(), run_time
                    )
                    if is_live
                    else table.read()
                )
                table.replace(
                    model.stamped(history, run_time), **table.notes | {"run": ""}
                )
        return self._load_layers(
            include_upstream(stored_tables), Run(sources, run_time, self), rebuild=True
        )

    def free_storage(self, retention: timedelta) -> Counter[str]:
        """Vacuum obsolete files written by this instance and return the bytes freed per table.

        Only files replaced or dropped at least `retention` ago are deleted. Files written by other applications are
        never deleted; `Table.unused_paths` lists those.
        """
        bytes_freed = Counter()
        for path, size in self._files.free(retention).items():
            bytes_freed[path.removeprefix(self.location).split("/")[2]] += size
        return bytes_freed

    def full_refresh(self, sources: Sources, run_time: datetime) -> dict[str, int]:
        """Drop all history and rebuild every layer from the current state of the sources."""
        self._require_order(Run(sources, run_time, self), names(SCHEDULED_MODELS))
        self.drop_snapshots()
        return self.run(
            replace(sources, shop=SinglePoll(sources.shop, run_time)),
            run_time,
            rebuild=True,
        )

    def drop_snapshots(self) -> None:
        for model in SNAPSHOT_MODELS:
            self.table(model.name).drop()

    def load_directly(
        self, sources: Sources, run_time: datetime, tables: Iterable[str]
    ) -> dict[str, int]:
        """Overwrite `tables` directly from the sources. Intermediate layers are computed but not stored."""
        return self._load_all(
            [MODELS[name] for name in tables],
            Run(sources, run_time, Preview(sources, run_time)),
            rebuild=True,
        )

    def load_with_inputs(
        self, sources: Sources, run_time: datetime, tables: Iterable[str]
    ) -> dict[str, int]:
        """Run a one-off build of tables in a single layer: store their direct inputs, then load them from those."""
        models = [MODELS[name] for name in tables]
        rows_written = self.load_directly(
            sources,
            run_time,
            dict.fromkeys(name for model in models for name in model.inputs),
        )
        return rows_written | self._load_all(
            models, Run(sources, run_time, self), rebuild=False
        )

    def backfill_daily_sales(
        self, sources: Sources, run_time: datetime, year: int
    ) -> int:
        """Recompute one year of the stored daily sales mart from the sources, leaving other years unchanged."""
        if not CALENDAR_START.year <= year <= CALENDAR_END.year:
            raise ValueError(f"{year} is not a year of the calendar")
        model = MODELS["mart_sales_performance_daily"]
        calendar = dimensions.build_calendar(
            self.spark, date(year, 1, 1), date(year, 12, 31)
        )
        orders = Preview(sources, run_time)["fact_orders"].filter(
            F.floor(F.col("date_id") / 10000) == year
        )
        recomputed = model.stamped(
            marts.sales_performance_daily(orders, calendar), run_time
        )
        return self.table(model.name).upsert(recomputed, ["date_id"])

    def _require_order(self, run: Run, tables: Iterable[str]) -> None:
        latest = max(
            (self.table(name).notes.get("run", "") for name in tables), default=""
        )
        if run.label < latest:
            raise RunOutOfOrder(
                f"{run.label} is before the last run, {latest}. If that was stamped wrongly, rewind."
            )

    def _load_layers(
        self, selected: set[str], run: Run, rebuild: bool
    ) -> dict[str, int]:
        rows_written = {}
        for layer in LAYERS:
            models = [
                model
                for name, model in MODELS.items()
                if name in selected and model.layer == layer
            ]
            rows_written |= self._load_all(models, run, rebuild and layer != "snapshot")
        return rows_written

    def _load_all(self, models: list[Model], run: Run, rebuild: bool) -> dict[str, int]:
        rows_written = run_concurrently(
            self.spark, lambda model: self._load(model, run, rebuild), models
        )
        return dict(zip(names(models), rows_written, strict=True))

    def _load(self, model: Model, run: Run, rebuild: bool) -> int:
        table = self.table(model.name)
        inputs = [self.table(name) for name in model.inputs]
        input_fingerprint = model.origin(run, inputs)
        if (
            rebuild
            or not table.exists
            or table.notes.get("origin") != input_fingerprint
        ):
            metadata = model.first_notes(run, inputs)
            rows_written = table.replace(
                *model.to_store(run),
                run=run.label,
                origin=input_fingerprint,
                **metadata,
            )
        elif table.notes["run"] < run.label:
            rows_written = model.update(run, table, inputs)
        else:
            rows_written = 0
        log.info("%s: %d rows written", model.name, rows_written)
        return rows_written
