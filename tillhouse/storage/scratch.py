"""Working space that outlives any executor: new folders below `spark.checkpoint.dir`."""

import tempfile
from collections.abc import Sequence
from pathlib import Path
from uuid import uuid4

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tillhouse.storage.files import TemporaryFolder

# Hashed keys are hex strings, which Snappy cannot compress. Zstandard level 1 halves their size at the same speed.
PARQUET_OPTIONS = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": "1",
    "parquet.size.statistics.enabled": "false",
}
# IDs, amounts and timestamps rarely repeat, so dictionary encoding would slow writes and produce larger files.
HIGH_CARDINALITY_TYPES = ("bigint", "decimal", "timestamp")
# Without this setting, shuffle files stay on the executors' disks until garbage collection finds them unused.
SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def create_scratch_folder(spark: SparkSession, purpose: str) -> TemporaryFolder:
    """Create an empty temporary folder shared by all executors."""
    shared_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not shared_dir:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        shared_dir = Path(tempfile.gettempdir()).as_uri()
    return TemporaryFolder(spark, shared_dir, f"tillhouse-{purpose}")


def write_measured(
    rows: DataFrame, folder: str, partition_by: Sequence[str] = (), **measures: Column
) -> dict:
    """Write Parquet to a new folder and return the row count ('rows') and `measures`, computed in the same pass."""
    observation = Observation()
    aggregates = [
        expr.alias(name)
        for name, expr in {"rows": F.count(F.lit(1)), **measures}.items()
    ]
    encoding_options = {
        f"parquet.enable.dictionary#{name}": False
        for name, dtype in rows.dtypes
        if dtype.startswith(HIGH_CARDINALITY_TYPES)
    }
    writer = rows.observe(observation, *aggregates).write.options(
        **PARQUET_OPTIONS, **encoding_options
    )
    writer.parquet(folder, partitionBy=list(partition_by) or None)
    return observation.get


def materialize_in(
    folder: str, rows: DataFrame, **measures: Column
) -> tuple[DataFrame, dict]:
    """Write `rows` to a new subfolder of `folder`. Return the stored DataFrame and the `write_measured` metrics."""
    path = f"{folder}/{uuid4().hex}"
    metrics = write_measured(rows, path, **measures)
    return rows.sparkSession.read.schema(rows.schema).parquet(path), metrics


def materialize_measured(rows: DataFrame, **measures: Column) -> tuple[DataFrame, dict]:
    """Compute `rows` once, truncating lineage and collecting metrics. The data is kept until the application ends."""
    return materialize_in(
        create_scratch_folder(rows.sparkSession, "step").path, rows, **measures
    )


def materialize(rows: DataFrame) -> DataFrame:
    """Compute `rows` once and truncate its lineage."""
    return materialize_measured(rows)[0]


class Workspace:
    """A context manager that stores a computation's intermediate tables and deletes them on exit.

    Results needed after exit must be materialized separately. Inside the context, each step's shuffle files are
    cleaned up as soon as its result is stored.
    """

    def __init__(self, spark: SparkSession, purpose: str):
        self._spark = spark
        self._folder = create_scratch_folder(spark, purpose)

    def __enter__(self) -> "Workspace":
        self._freed_before = self._spark.conf.get(SHUFFLE_CLEANUP_CONF)
        self._spark.conf.set(SHUFFLE_CLEANUP_CONF, "true")
        return self

    def __exit__(self, *exc_info) -> None:
        self._spark.conf.set(SHUFFLE_CLEANUP_CONF, self._freed_before)
        self._folder.remove()

    def store_measured(
        self, rows: DataFrame, **measures: Column
    ) -> tuple[DataFrame, dict]:
        return materialize_in(self._folder.path, rows, **measures)

    def store(self, rows: DataFrame) -> DataFrame:
        return self.store_measured(rows)[0]
