"""Compare each streaming job with a pure-Python reference implementation, under out-of-order input and failures."""

import random
from collections import defaultdict
from datetime import datetime, timedelta
from decimal import Decimal
from itertools import groupby, product
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from tests.odd_sources import generate_edge_case_tables
from tests.support import SMALL_PARTS_CONF, row_multiset, create_df, settings
from tillhouse.storage.files import Files
from tillhouse.storage.table import Table
from tillhouse.streaming.job import StreamJob, read_extracts
from tillhouse.streaming.orders import CurrentOrders, OrderHistory
from tillhouse.streaming.payments import PaymentMatches, match_payments_within_day
from tillhouse.streaming.sales import CategoryRevenue, DailySales

TABLES = generate_edge_case_tables(seed=5)
ORDERS = sorted(
    TABLES["shop_orders"], key=lambda row: (row["order_id"], row["extracted_at"])
)
CATEGORIES = {1: "Tea", 2: "Tea", 3: "Toys"}
NUM_BATCHES = 3
DAY = timedelta(days=1)


def trim_spaces(text: str | None) -> str | None:
    return text and text.strip(" ")


def current_orders() -> list[tuple]:
    return [
        tuple(row.values()) for row in {row["order_id"]: row for row in ORDERS}.values()
    ]


def order_history() -> list[tuple]:
    history = []
    for order_id, rows in groupby(ORDERS, key=lambda row: row["order_id"]):
        state_groups = groupby(
            rows, key=lambda row: (row["status"], row["total_amount"])
        )
        versions = [
            (*state, next(group)["extracted_at"]) for state, group in state_groups
        ]
        end_times = [version[-1] for version in versions[1:]] + [None]
        history += [
            (order_id, i + 1, *version, end_times[i])
            for i, version in enumerate(versions)
        ]
    return history


def daily_sales() -> list[tuple]:
    amounts_by_key = defaultdict(list)
    for _, _, order_date, status, amount, *_ in current_orders():
        if order_date:
            amounts_by_key[order_date.date(), trim_spaces(status)].append(
                amount or Decimal(0)
            )
    return [
        (*key, len(amounts), sum(amounts)) for key, amounts in amounts_by_key.items()
    ]


def match_payments(orders: set[tuple], payments: list[tuple]) -> list[tuple]:
    results = []
    for order_id, order_date in orders:
        matches = [
            (payment_id, ts)
            for key, ts, payment_id in payments
            if key == order_id and 0 * DAY <= ts - order_date <= DAY
        ]
        results.append(
            (
                order_id,
                order_date,
                len(dict(matches)),
                min((ts for _, ts in matches), default=None),
            )
        )
    return results


def payment_matches() -> list[tuple]:
    successful_payments = [
        row
        for row in TABLES["shop_payments"]
        if trim_spaces(row["status"]) == "SUCCESS" and row["payment_date"]
    ]
    return match_payments(
        {(row["order_id"], row["order_date"]) for row in ORDERS if row["order_date"]},
        [
            (row["order_id"], row["payment_date"], row["payment_id"])
            for row in successful_payments
        ],
    )


def category_revenue() -> list[tuple]:
    sales_by_key = defaultdict(list)
    for line in TABLES["shop_order_items"]:
        key = (line["updated_at"] or line["extracted_at"]).date(), CATEGORIES.get(
            line["product_id"], "Unknown"
        )
        sales_by_key[key].append(
            (1, line["quantity"] or 0, line["subtotal"] or Decimal(0))
        )
    return [
        (*key, *map(sum, zip(*lines, strict=True)))
        for key, lines in sales_by_key.items()
    ]


EXPECTED = {
    CurrentOrders: current_orders,
    OrderHistory: order_history,
    DailySales: daily_sales,
    PaymentMatches: payment_matches,
    CategoryRevenue: category_revenue,
}


def write_landing_files(
    folder: Path, job_class: type[StreamJob], *batch_ids: int
) -> None:
    for table, batch_id in product(job_class.reads, batch_ids):
        batch = pa.Table.from_pylist(
            TABLES[f"shop_{table.name}"][batch_id::NUM_BATCHES],
            to_arrow_schema(table.schema),
        )
        (folder / table.name).mkdir(exist_ok=True)
        pq.write_table(batch, folder / table.name / f"{batch_id}.parquet")


def catch_up(spark, folder: Path, job_class: type[StreamJob]) -> StreamJob:
    """Start a new job instance to simulate a restart, and process pending files one per micro-batch."""
    categories_df = create_df(
        spark, "product_id bigint, category_name string", CATEGORIES.items()
    )
    job = job_class(
        spark,
        str(folder / "job"),
        *([categories_df] if job_class is CategoryRevenue else []),
        free_after=timedelta(0),
    )
    job.catch_up(
        *(
            read_extracts(spark, str(folder / table.name), table, files_per_batch=1)
            for table in job_class.reads
        )
    )
    return job


@pytest.mark.parametrize("kind", EXPECTED)
def test_result_is_complete_after_out_of_order_input_and_restart(
    spark, tmp_path, as_if_large, kind
):
    write_landing_files(tmp_path, kind, 2, 0)
    catch_up(spark, tmp_path, kind)
    write_landing_files(tmp_path, kind, 1)
    assert row_multiset(catch_up(spark, tmp_path, kind).result()) == row_multiset(
        EXPECTED[kind]()
    )


@pytest.mark.parametrize(
    "published", [False, True], ids=["before_its_write", "after_its_write"]
)
@pytest.mark.parametrize("kind", EXPECTED)
def test_failed_batch_is_applied_exactly_once(spark, tmp_path, kind, published):
    original_publish = Files.publish_text

    def failing_publish(files: Files, path: str, *args, **kwargs) -> None:
        is_second_commit = path.endswith("result/manifests/0000000/002.json")
        if published or not is_second_commit:
            original_publish(files, path, *args, **kwargs)
        if is_second_commit:
            raise OSError("machine lost")

    write_landing_files(tmp_path, kind, *range(NUM_BATCHES))
    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        StreamingQueryException, match="machine lost"
    ):
        patch.setattr(Files, "publish_text", failing_publish)
        catch_up(spark, tmp_path, kind)
    assert row_multiset(catch_up(spark, tmp_path, kind).result()) == row_multiset(
        EXPECTED[kind]()
    )


def test_payment_matching_equals_brute_force_reference(spark, either_size):
    rng = random.Random(0)

    def random_timestamp() -> datetime:
        return datetime(2025, 1, 1) + timedelta(
            hours=6 * rng.randint(0, 16), microseconds=rng.randint(-1, 1)
        )

    orders = {(rng.randint(1, 4), random_timestamp()) for _ in range(150)}
    payments = [
        (rng.randint(2, 5), random_timestamp(), rng.randint(1, 12)) for _ in range(150)
    ]
    events_df = create_df(
        spark,
        "order_id int, at timestamp_ntz, payment_id int",
        [(*order, None) for order in orders] + payments,
    )
    assert row_multiset(match_payments_within_day(events_df)) == row_multiset(
        match_payments(orders, payments)
    )


def test_payment_matching_spreads_skewed_order_across_partitions(spark, as_if_large):
    timestamps = [
        datetime(2025, 1, 1) + timedelta(seconds=second) for second in range(2_000)
    ]
    rows = [
        (1, ts, payment_id)
        for i, ts in enumerate(timestamps)
        for payment_id in (None, i)
    ]
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        matched_df = match_payments_within_day(
            create_df(spark, "order_id int, at timestamp_ntz, payment_id int", rows)
        )
        actual = matched_df.withColumn("task", F.spark_partition_id()).collect()
    assert row_multiset(row[:4] for row in actual) == row_multiset(
        (1, ts, 2_000 - i, ts) for i, ts in enumerate(timestamps)
    )
    assert max(row_multiset(row[4:] for row in actual).values()) < 1_000


def test_batch_with_existing_and_new_order_rewrites_only_affected_log_part(
    spark, tmp_path
):
    def ingest_and_list_log_files(day: int, order_ids: list[int]) -> set[str]:
        rows = [
            {
                "order_id": key,
                "status": str(key**day),
                "extracted_at": datetime(2025, 1, day),
            }
            for key in order_ids
        ]
        (tmp_path / "orders").mkdir(exist_ok=True)
        schema = to_arrow_schema(OrderHistory.reads[0].schema)
        pq.write_table(
            pa.Table.from_pylist(rows, schema), tmp_path / "orders" / f"{day}.parquet"
        )
        return set(
            Table(spark, f"{catch_up(spark, tmp_path, OrderHistory).location}/log")
            .read()
            .inputFiles()
        )

    with settings(spark, SMALL_PARTS_CONF):
        files_before = ingest_and_list_log_files(8, list(range(8_000)))
        files_after = ingest_and_list_log_files(9, [3, 8_001])
    assert len(files_before) >= 4 and len(files_before - files_after) == 1
