"""Generate small source tables full of edge cases and dirty data. All names and contact details are synthetic.

IDs are drawn from a narrow range to produce duplicates and orphaned foreign keys, and a third of all references are
skewed to ID 1. Only the source guarantees hold: keys and extraction timestamps are non-null, and rows that match on
both are exact duplicates.
"""

import random
from collections.abc import Sequence
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructField, StructType

from tillhouse import domain
from tillhouse.sources import schemas
from tillhouse.sources.schemas import TEXT, columns

MICROSECOND = timedelta(microseconds=1)
# Each run timestamp, and one microsecond before and after it.
BOUNDARY_TIMESTAMPS = [
    run + offset * MICROSECOND
    for run in (domain.LAST_YEAR, domain.MID_YEAR, domain.PRESENT)
    for offset in (-1, 0, 1)
]
EXTREME_TIMESTAMPS = [
    datetime(1969, 12, 31, 23, 30),
    datetime(2019, 12, 31, 23),
    datetime(2029, 12, 31, 23),
    domain.END_OF_TIME,
]

EDGE_CASE_STRINGS = [
    "",
    " ",
    "Unknown",
    "N/A",
    "\ttab",
    "\u00a0hard",
    ' a, "b"\\\nc ',
    "d\r\ne",
    "Ünï 😀",
    "\uffed",
    "null",
]
COLUMN_CHOICES = {
    "payment_method": domain.PAYMENT_METHODS,
    "carrier": domain.CARRIERS,
    "reason": domain.RETURN_REASONS,
    "loyalty_tier": (*domain.LOYALTY_TIERS, "bronz", "SILVR", "gol", "Plat", "SİLVER"),
    "email": [
        f"{name}{number}@example.com" for name in ("ann", "ANN") for number in range(12)
    ],
    "phone": [f"555-01{number:02}" for number in range(30)],
    "eval_set": ("prior", "prior", *domain.EVAL_SETS),
    "entity": (
        "categories",
        "categories",
        "suppliers",
        "warehouses",
        "employees",
        "coupons",
    ),
    "kind": ("aisle", "department", "floor"),
    "file_set": ("prior", "prior", "train", "test"),
    "reordered": (0, 1, 1, 2),
    "capacity": (99, 100, 5000),
    "hire_date": (date(2025, 11, 20), date(2026, 1, 1), date(2026, 1, 2)),
    "is_current": (True, False),
    "days_since_prior_order": (0.0, 7.5, 30.0),
}
STATUSES = {
    "shop_orders": domain.ORDER_STATUSES,
    "shop_payments": ("SUCCESS", *domain.PAYMENT_STATUSES),
    "shop_shipments": domain.SHIPMENT_STATUSES,
    "shop_returns": ("APPROVED", *domain.RETURN_STATUSES),
}

# Maps each landing table to its schema and the non-null key columns that identify its rows.
SOURCE_SPECS = {
    **{
        f"shop_{table.name}": (
            table.schema,
            (table.key, "extracted_at") if table.key else (),
        )
        for table in schemas.SHOP_TABLES
        if table not in schemas.LOOKUP_TABLES
    },
    "shop_lookups": (
        StructType([*columns(entity=TEXT), *schemas.CATEGORIES.schema]),
        ("entity", "entity_id", "extracted_at"),
    ),
    "grocery_orders": (schemas.GROCERY_SCHEMAS["orders"], ("order_id",)),
    "grocery_products": (schemas.GROCERY_SCHEMAS["products"], ("product_id",)),
    "grocery_shelves": (
        StructType([*schemas.SHELF_SCHEMA, *columns(kind=TEXT)]),
        ("kind", "shelf_id"),
    ),
    "grocery_order_products": (
        StructType([*schemas.BASKET_LINE_SCHEMA, *columns(file_set=TEXT)]),
        ("order_id", "product_id"),
    ),
}


def write_sources(folder: Path, **tables: Sequence[dict]) -> str:
    """Write all source tables as Parquet. Omitted tables are empty, and omitted columns are null."""
    folder.mkdir(parents=True, exist_ok=True)
    for name, (schema, _) in SOURCE_SPECS.items():
        arrow_table = pa.Table.from_pylist(
            list(tables.get(name, ())), schema=to_arrow_schema(schema)
        )
        pq.write_table(arrow_table, folder / f"{name}.parquet")
    return str(folder)


def generate_edge_case_tables(
    seed: int, num_rows: int = 300, max_id: int = 40
) -> dict[str, list[dict]]:
    rng = random.Random(seed)
    return {
        name: _generate_edge_case_rows(rng, name, num_rows, max_id)
        for name in SOURCE_SPECS
    }


def _generate_edge_case_rows(
    rng: random.Random, table: str, num_rows: int, max_id: int
) -> list[dict]:
    schema, key_columns = SOURCE_SPECS[table]
    non_null_columns = (*key_columns, "extracted_at", "file_set")
    rows = [
        {
            column.name: (
                _random_value(rng, table, column, max_id)
                if column.name in non_null_columns or rng.random() > 0.1
                else None
            )
            for column in schema
        }
        for _ in range(num_rows)
    ]
    if key_columns:
        rows = list(
            {tuple(row[name] for name in key_columns): row for row in rows}.values()
        )
    if table not in ("grocery_products", "grocery_shelves"):
        rows += rng.choices(rows, k=len(rows) // 5)
    return rng.sample(rows, len(rows))


def _random_value(rng: random.Random, table: str, column: StructField, max_id: int):
    type_name = column.dataType.typeName()
    choices = (
        STATUSES[table] if column.name == "status" else COLUMN_CHOICES.get(column.name)
    )
    if type_name == "string":
        text = rng.choice(choices or ("Tea", "Toys", "Tools"))
        return (
            rng.choice((f" {text} ", text.lower(), rng.choice(EDGE_CASE_STRINGS)))
            if rng.random() < 0.25
            else text
        )
    if choices:
        return rng.choice(choices)
    if type_name == "long":
        return 1 if rng.random() < 1 / 3 else rng.randint(-2, max_id)
    if type_name == "integer":
        return rng.randint(-2, 5)
    if type_name == "decimal":
        return Decimal(
            rng.choice((0, 5, 10, 11, -1005, 1000, 1000, 3333, 9_999_999_999))
        ).scaleb(-2)
    return _random_timestamp(rng, polled=column.name == "extracted_at")


def _random_timestamp(rng: random.Random, polled: bool) -> datetime:
    draw = rng.random()
    if draw < 0.2:
        return rng.choice(
            BOUNDARY_TIMESTAMPS if polled else BOUNDARY_TIMESTAMPS + EXTREME_TIMESTAMPS
        )
    if draw < 0.7:
        return domain.MID_YEAR + timedelta(minutes=20) * rng.randint(-100, 100)
    return datetime(2022, 12, 1) + timedelta(hours=rng.randint(0, 27_000))
