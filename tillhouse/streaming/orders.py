"""Streaming jobs that maintain current order state and order history from order extracts."""

from pyspark.sql import DataFrame

from tillhouse.operators.history import find_versions
from tillhouse.operators.sequences import get_latest_rows
from tillhouse.sources.schemas import ORDERS
from tillhouse.streaming.job import ORDER_LAYOUT, StreamJob, is_new_batch


class CurrentOrders(StreamJob):
    """Keep the latest extract per order by merging each micro-batch into the output table, the job's only state."""

    reads, layout = (ORDERS,), ORDER_LAYOUT

    def _plan(self, orders: DataFrame) -> DataFrame:
        return orders

    def _write(self, batch_df: DataFrame, batch_id: int) -> None:
        target = self._result()
        if is_new_batch(target, batch_id):
            combined = (
                batch_df.unionByName(target.read(only=batch_df.select("order_id")))
                if target.exists
                else batch_df
            )
            target.upsert(
                get_latest_rows(combined, "order_id", "extracted_at"),
                ["order_id"],
                batch=batch_id,
            )


class OrderHistory(StreamJob):
    """Maintain the SCD Type 2 history of each order, with version numbers.

    A late-arriving extract can turn a previously unchanged one into a new version, so all extracts are logged and the
    history of each order in a micro-batch is recomputed from the log.
    """

    reads, layout = (ORDERS,), ORDER_LAYOUT

    def _plan(self, orders: DataFrame) -> DataFrame:
        return orders.select("order_id", *ORDERS.tracked, "extracted_at")

    def _write(self, batch_df: DataFrame, batch_id: int) -> None:
        target = self._result()
        if is_new_batch(target, batch_id):
            extracts = self._log_and_recall(batch_df)
            versions = find_versions(
                extracts,
                "order_id",
                "extracted_at",
                ORDERS.tracked,
                position="version_number",
            )
            rows = versions.select(
                "order_id", "version_number", *ORDERS.tracked, "valid_from", "valid_to"
            )
            target.replace_groups(rows, ["order_id"], batch=batch_id)
