"""Shared code for streaming jobs: file sources, checkpointing and exactly-once micro-batch writes."""

from abc import ABC, abstractmethod
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tillhouse.sources.schemas import ShopTable
from tillhouse.storage.files import ReleasedFileTracker
from tillhouse.storage.layout import Layout
from tillhouse.storage.table import Table

# A job's output table and its state table.
TABLE_NAMES = ("result", "log")
ORDER_LAYOUT = Layout("order_id", ["order_id"])


def read_extracts(
    spark: SparkSession, folder: str, table: ShopTable, files_per_batch: int = 1_000
) -> DataFrame:
    """Stream a shop table's Parquet files from `folder` and its subdirectories."""
    reader = spark.readStream.schema(table.schema)
    return reader.options(
        maxFilesPerTrigger=files_per_batch, recursiveFileLookup=True
    ).parquet(folder)


class StreamJob(ABC):
    """Base class for jobs that store their tables and checkpoint under `location` and resume from it on restart.

    If `free_after` is set, files written and replaced since the job started are deleted after that retention period.
    """

    # Source tables of the input streams, in argument order.
    reads: tuple[ShopTable, ...]
    layout = Layout()

    def __init__(
        self, spark: SparkSession, location: str, free_after: timedelta | None = None
    ):
        self.spark = spark
        self.location = location.rstrip("/")
        self._free_after = free_after
        self._files = ReleasedFileTracker(spark, location)

    def result(self) -> DataFrame:
        """Read the output table as of the last committed micro-batch."""
        return self._result().read()

    def start(self, *streams: DataFrame, **trigger) -> StreamingQuery:
        """Start the streaming query with a Spark trigger, such as `processingTime="5 minutes"`."""
        writer = self._plan(*streams).writeStream.foreachBatch(self._write_and_free)
        return (
            writer.option("checkpointLocation", f"{self.location}/progress")
            .trigger(**trigger)
            .start()
        )

    def catch_up(self, *streams: DataFrame) -> None:
        """Process all currently available data, then stop."""
        self.start(*streams, availableNow=True).awaitTermination()

    @abstractmethod
    def _plan(self, *streams: DataFrame) -> DataFrame:
        """Build the streaming DataFrame from the input streams."""

    @abstractmethod
    def _write(self, batch_df: DataFrame, batch_id: int) -> None:
        """Apply a micro-batch. Spark replays it after a failure, so each write records the batch id for idempotency."""

    def _write_and_free(self, batch_df: DataFrame, batch_id: int) -> None:
        self._write(batch_df, batch_id)
        if self._free_after is not None:
            self._files.free(self._free_after)

    def _result(self) -> Table:
        return Table(self.spark, f"{self.location}/result", self.layout, self._files)

    def _log(self) -> Table:
        return Table(self.spark, f"{self.location}/log", ORDER_LAYOUT, self._files)

    def _log_and_recall(self, batch_df: DataFrame) -> DataFrame:
        """Upsert a micro-batch into the log and return all logged rows for its orders, skipping unrelated files."""
        log_table = self._log()
        log_table.upsert(batch_df.distinct(), batch_df.columns)
        return log_table.read(only=batch_df.select("order_id"))


def is_new_batch(table: Table, batch_id: int) -> bool:
    return table.notes.get("batch", -1) < batch_id
