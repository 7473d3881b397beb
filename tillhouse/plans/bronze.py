"""Bronze layer: raw source values with warehouse column names and types, plus audit columns."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DecimalType, StructField

from tillhouse.domain import GROCERY_SOURCE, SHOP_SOURCE
from tillhouse.functions.dates import date_literal, timestamp_literal
from tillhouse.functions.numbers import AMOUNT_TYPE
from tillhouse.sources.schemas import ShopTable

# Source-to-bronze column name mapping for each shop table.
COLUMN_RENAMES = {
    "orders": {"order_date": "order_created_at", "status": "order_status"},
    "payments": {
        "amount": "payment_amount",
        "payment_date": "payment_created_at",
        "status": "payment_status",
    },
    "shipments": {"status": "shipment_status"},
    "returns": {"reason": "return_reason", "status": "return_status"},
    "customers": {
        "email": "customer_email",
        "phone": "customer_phone",
        "address": "customer_address",
    },
}


def build_shop_bronze(
    table: ShopTable, df: DataFrame, loaded_at: datetime, *extra_columns: str
) -> DataFrame:
    """Build a bronze table from shop rows, or from the snapshot if the table has tracked columns."""
    scd_columns = ["scd_id", "valid_from", "valid_to"] if table.tracked else []
    bronze_df = df.select(
        *map(_widen_type, table.values),
        *scd_columns,
        *extra_columns,
        *_audit_columns(SHOP_SOURCE, loaded_at)
    )
    return bronze_df.withColumnsRenamed(COLUMN_RENAMES.get(table.name, {}))


def build_grocery_bronze(df: DataFrame, loaded_at: datetime) -> DataFrame:
    return df.select("*", *_audit_columns(GROCERY_SOURCE, loaded_at))


def filter_shop_rows(df: DataFrame) -> DataFrame:
    """Filter a multi-source table to the rows from the shop source."""
    return df.filter(F.col("_source_system") == SHOP_SOURCE)


def _widen_type(column: StructField) -> Column | str:
    if isinstance(column.dataType, DecimalType):
        return F.col(column.name).cast(AMOUNT_TYPE)
    if isinstance(column.dataType, BooleanType):
        return F.col(column.name).cast("string")
    return column.name


def _audit_columns(source: str, loaded_at: datetime) -> list[Column]:
    return [
        F.lit(source).alias("_source_system"),
        timestamp_literal(loaded_at).alias("_bronze_loaded_at"),
        date_literal(loaded_at.date()).alias("_bronze_load_date"),
    ]
