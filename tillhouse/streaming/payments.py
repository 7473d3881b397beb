"""Match the order and payment streams to identify orders paid within 24 hours."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.sequences import KeyWindow, apply_skew_aware_window
from tillhouse.sources.schemas import ORDERS, PAYMENTS
from tillhouse.streaming.job import ORDER_LAYOUT, StreamJob, is_new_batch


class PaymentMatches(StreamJob):
    """Track the count and earliest time of successful payments within 24 hours, per order and order date.

    Spark's stream-stream outer join requires a watermark, which would drop late rows. Instead, both streams are written
    to one log, and every order affected by a micro-batch from either stream is rematched from that log.
    """

    reads, layout = (ORDERS, PAYMENTS), ORDER_LAYOUT

    def _plan(self, orders: DataFrame, payments: DataFrame) -> DataFrame:
        order_events = orders.select("order_id", F.col("order_date").alias("at"))
        successful_payments = payments.filter(F.trim("status") == "SUCCESS")
        payment_events = successful_payments.select(
            "order_id", F.col("payment_date").alias("at"), "payment_id"
        )
        return order_events.unionByName(
            payment_events, allowMissingColumns=True
        ).dropna(subset=["order_id", "at"])

    def _write(self, batch_df: DataFrame, batch_id: int) -> None:
        target = self._result()
        if is_new_batch(target, batch_id):
            target.upsert(
                match_payments_within_day(self._log_and_recall(batch_df)),
                ["order_id", "order_date"],
                batch=batch_id,
            )


def match_payments_within_day(events: DataFrame) -> DataFrame:
    """Match orders to payments, given events with `order_id`, `at` and `payment_id` (null for order events).

    Joining orders to payments would be quadratic for an id with many of both. A payment matches orders placed in the
    preceding 24 hours, so a running total per id is incremented at the start of that interval and decremented after
    its end. The first matching payment is the next one in event-time order.
    """
    is_order = F.col("payment_id").isNull()
    tagged_events = events.select(
        "order_id",
        "at",
        is_order.alias("placed"),
        F.when(~is_order, F.col("at")).alias("paid"),
    )
    timeline = tagged_events.unionByName(
        _payment_count_deltas(events.filter(~is_order)), allowMissingColumns=True
    )

    def add_running_aggregates(df: DataFrame, window: KeyWindow) -> DataFrame:
        per_timestamp = df.groupBy(df.drop("placed", "paid", "payments").columns).agg(
            F.bool_or("placed").alias("placed"),
            F.min("paid").alias("paid"),
            F.sum("payments").alias("payments"),
        )
        return window.with_running(
            window.with_running(per_timestamp, "payments", F.sum),
            "paid",
            F.min,
            backward=True,
        )

    matched = apply_skew_aware_window(
        timeline, ["order_id"], ["at"], add_running_aggregates, skewed_like=events
    ).filter("placed")
    first_paid_at = F.when(F.col("payments") > 0, F.col("paid"))
    return matched.select(
        "order_id", "at", F.zeroifnull("payments"), first_paid_at
    ).toDF("order_id", "order_date", "payments", "first_paid_at")


def _payment_count_deltas(payments: DataFrame) -> DataFrame:
    """Return the +1/-1 deltas to each order's matching `payments` count, with their timestamps in `at`.

    A payment may have several timestamps but counts once, so its intervals are merged per day. Within a day, it matches
    up to its last timestamp, and again from 24 hours before its first timestamp of the next day.
    """
    one_day = F.expr("INTERVAL 1 DAY")
    one_microsecond = F.expr("INTERVAL 1 MICROSECOND")
    exploded = payments.withColumn("early", F.explode(F.lit([False, True])))
    boundary_ts = F.when(F.col("early"), F.col("at") - one_day).otherwise(F.col("at"))
    daily_bounds = exploded.groupBy(
        "order_id",
        "payment_id",
        F.to_date(boundary_ts).cast("timestamp_ntz").alias("midnight"),
    ).agg(
        (F.max(F.when(~F.col("early"), boundary_ts)) + one_microsecond).alias("stop"),
        F.min(F.when(F.col("early"), boundary_ts)).alias("start"),
    )
    midnight = F.col("midnight")
    stop = F.coalesce("stop", midnight)
    start = F.greatest(stop, F.coalesce("start", midnight + one_day))

    def build_delta(timestamp: Column, delta: int) -> Column:
        return F.struct(timestamp.alias("at"), F.lit(delta).alias("payments"))

    deltas = F.array(
        build_delta(midnight, 1),
        build_delta(stop, -1),
        build_delta(start, 1),
        build_delta(midnight + one_day, -1),
    )
    return daily_bounds.select("order_id", F.inline(deltas))
