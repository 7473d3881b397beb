"""Lazy previews of warehouse tables, computed directly from the sources."""

from datetime import datetime

from pyspark.sql import DataFrame

from tillhouse.sources import Sources
from tillhouse.warehouse.catalog import MODELS
from tillhouse.warehouse.models import Run


class Preview:
    """Exposes each table as a lazy DataFrame over the sources, matching an initial load at the given time.

    Nothing is written, and Spark prunes unused columns. This suits ad hoc reports and checks; use a `Warehouse` for
    tables that are read repeatedly.
    """

    def __init__(self, sources: Sources, at: datetime):
        self._run = Run(sources, at, self)
        self._plans: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._plans:
            self._plans[name] = MODELS[name].build(self._run)
        return self._plans[name]
