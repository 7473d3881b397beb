"""Read the shop's tables, which are updated in place, from a log of polled extracts or directly from the database."""

import time
from abc import ABC, abstractmethod
from collections.abc import Mapping
from dataclasses import dataclass, field
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from tillhouse.functions.dates import timestamp_literal
from tillhouse.operators.sequences import get_latest_rows
from tillhouse.operators.skew import is_small
from tillhouse.sources.schemas import LOOKUP_TABLES, TEXT, TIME, ShopTable, columns
from tillhouse.storage.files import list_files, listing_digest
from tillhouse.storage.scratch import materialize

# A receipt stores a digest of the files older than each of these ages. A file moved in with an old modification time
# invalidates only the digests covering that time, so only files modified since the next older cutoff are reread.
RECEIPT_AGES = (
    timedelta(0),
    timedelta(minutes=15),
    timedelta(hours=6),
    timedelta(days=7),
)

# Maps columns of the shared lookup schema to their names in the shop database.
DATABASE_LOOKUP_COLUMNS = {
    "categories": {
        "entity_id": "category_id",
        "name": "category_name",
        "parent_category_id": "parent_category_id",
    },
    "suppliers": {
        "entity_id": "supplier_id",
        "name": "supplier_name",
        "email": "contact_email",
        "phone": "contact_phone",
        "country": "country",
    },
    "warehouses": {
        "entity_id": "warehouse_id",
        "name": "warehouse_name",
        "location": "location",
        "capacity": "capacity",
    },
    "employees": {
        "entity_id": "employee_id",
        "name": "last_name",
        "email": "email",
        "first_name": "first_name",
        "hire_date": "hire_date",
        "warehouse_id": "warehouse_id",
    },
}


@dataclass(frozen=True)
class Arrivals:
    """A checkpoint of the source's current contents (`receipt`) and any potentially late-arriving rows (`late`)."""

    receipt: dict | None = None
    late: DataFrame | None = None


class ShopSource(ABC):
    """A source of rows matching `ShopTable.schema`. Watermarks are literals, so their filters can be pushed down."""

    def arrivals(
        self,
        table: ShopTable,
        receipt: dict | None = None,
        mark: datetime | None = None,
    ) -> Arrivals:
        """Find extracts at or before the watermark `mark` that arrived since `receipt`.

        The result may include previously seen rows. Call this before reading, so that data landing in between is
        detected on the next run. Live sources never have late arrivals.
        """
        return Arrivals()

    @abstractmethod
    def extracts(self, table: ShopTable, after: datetime | None = None) -> DataFrame:
        """Return all extracted rows, or only those extracted strictly after the given watermark."""

    @abstractmethod
    def current(
        self, table: ShopTable, updated_after: datetime | None = None
    ) -> DataFrame:
        """Return the table's current rows, or only those with `updated_at` strictly after the given watermark."""


@dataclass(frozen=True)
class ShopExtracts(ShopSource):
    """Reads the Parquet tables `shop_<name>.parquet`, to which each poll appends new and changed rows.

    The four lookup tables are landed together in `shop_lookups.parquet`. If `until` is set, later polls are ignored.
    A poll may land in several parts and out of order.
    """

    spark: SparkSession
    folder: str
    until: datetime | None = None

    def arrivals(
        self,
        table: ShopTable,
        receipt: dict | None = None,
        mark: datetime | None = None,
    ) -> Arrivals:
        previous_digests = dict(receipt["files"]) if receipt else {}
        cutoffs = [
            time.time_ns() // 1_000 - age // timedelta(microseconds=1)
            for age in RECEIPT_AGES
        ]
        all_cutoffs = [*cutoffs, *previous_digests]
        digest_row = (
            list_files(self.spark, self._path(table))
            .agg(*map(listing_digest, all_cutoffs))
            .first()
        )
        digests = dict(zip(all_cutoffs, digest_row, strict=True))
        new_receipt = {
            "files": [(ts, digests[ts]) for ts in cutoffs],
            "until": self.until and self.until.isoformat(),
        }
        if mark is None:
            return Arrivals(new_receipt)
        late_df = self.extracts(table).filter(
            F.col("extracted_at") <= timestamp_literal(mark)
        )
        if valid_cutoffs := [
            ts for ts, digest in previous_digests.items() if digests[ts] == digest
        ]:
            # Spark applies metadata-only predicates to the file listing, so older files are not opened.
            is_unseen = F.col("_metadata.file_modification_time") > F.timestamp_micros(
                F.lit(max(valid_cutoffs))
            )
            if (
                receipt["until"]
                and (previous_until := datetime.fromisoformat(receipt["until"])) < mark
            ):
                is_unseen |= F.col("extracted_at") > timestamp_literal(previous_until)
            late_df = late_df.filter(is_unseen)
        return Arrivals(new_receipt, late_df)

    def extracts(self, table: ShopTable, after: datetime | None = None) -> DataFrame:
        if table in LOOKUP_TABLES:
            lookups_df = self._read(
                table, StructType([*table.schema, *columns(entity=TEXT)])
            )
            df = lookups_df.filter(F.col("entity") == table.name).drop("entity")
        else:
            df = self._read(table, table.schema)
        if self.until is not None:
            df = df.filter(F.col("extracted_at") <= timestamp_literal(self.until))
        return _filter_after_watermark(df, "extracted_at", after)

    def current(
        self, table: ShopTable, updated_after: datetime | None = None
    ) -> DataFrame:
        df = self.extracts(table)
        if table.key is None:
            return _filter_after_watermark(df, "updated_at", updated_after)
        if updated_after is not None and not is_small(df):
            # Skip polls before the first row past the watermark: their rows cannot qualify or supersede one that does.
            min_ts = (
                _filter_after_watermark(df, "updated_at", updated_after)
                .agg(F.min("extracted_at"))
                .first()[0]
            )
            df = (
                df.limit(0)
                if min_ts is None
                else df.filter(F.col("extracted_at") >= timestamp_literal(min_ts))
            )
        return _filter_after_watermark(
            get_latest_rows(df, table.key, "extracted_at"), "updated_at", updated_after
        )

    def _path(self, table: ShopTable) -> str:
        return f"{self.folder}/shop_{'lookups' if table in LOOKUP_TABLES else table.name}.parquet"

    def _read(self, table: ShopTable, schema: StructType) -> DataFrame:
        return self.spark.read.schema(schema).parquet(self._path(table))


@dataclass(frozen=True)
class SinglePoll(ShopSource):
    """Exposes another source's current state, without its history, as a single extract taken at `polled_at`."""

    shop: ShopSource
    polled_at: datetime

    def arrivals(
        self,
        table: ShopTable,
        receipt: dict | None = None,
        mark: datetime | None = None,
    ) -> Arrivals:
        return self.shop.arrivals(table)

    def extracts(self, table: ShopTable, after: datetime | None = None) -> DataFrame:
        return _filter_after_watermark(self.current(table), "extracted_at", after)

    def current(
        self, table: ShopTable, updated_after: datetime | None = None
    ) -> DataFrame:
        return self.shop.current(table, updated_after).withColumn(
            "extracted_at", timestamp_literal(self.polled_at)
        )


@dataclass(frozen=True)
class LiveShop(ShopSource):
    """Reads the shop's eleven live tables, which hold only current state. `extracted_at` is set to `polled_at`."""

    spark: SparkSession
    location: str
    polled_at: datetime

    def extracts(self, table: ShopTable, after: datetime | None = None) -> DataFrame:
        return _filter_after_watermark(self.current(table), "extracted_at", after)

    def current(
        self, table: ShopTable, updated_after: datetime | None = None
    ) -> DataFrame:
        source_names = get_live_column_names(table)
        value_columns = [
            (
                F.col(source_names[column.name])
                if column.name in source_names
                else F.lit(None)
            ).cast(column.dataType)
            for column in table.values
        ]
        df = _filter_after_watermark(
            self._table(table, updated_after), "updated_at", updated_after
        )
        return df.select(
            *value_columns, "updated_at", timestamp_literal(self.polled_at)
        ).toDF(*table.schema.names)

    @abstractmethod
    def _table(self, table: ShopTable, updated_after: datetime | None) -> DataFrame:
        """Read the table with the columns of `get_live_schema`. The watermark may be used to plan the read."""


class ShopExport(LiveShop):
    """Reads tables exported as Parquet files or folders at `<location>/<name>.parquet`."""

    def _table(self, table: ShopTable, updated_after: datetime | None) -> DataFrame:
        return self.spark.read.schema(get_live_schema(table)).parquet(
            f"{self.location}/{table.name}.parquet"
        )


@dataclass(frozen=True)
class ShopDatabase(LiveShop):
    """Reads tables from a database `schema` over JDBC, each in up to `connections` parallel ID-range partitions.

    `options` are passed to Spark's JDBC source (user, password, fetchsize and so on).
    """

    schema: str | None = None
    connections: int = 8
    options: Mapping[str, str] = field(default_factory=dict, repr=False)

    def extracts(self, table: ShopTable, after: datetime | None = None) -> DataFrame:
        # A snapshot scans each extract several times. Query the live database once so that all scans are consistent.
        return materialize(super().extracts(table, after))

    def _table(self, table: ShopTable, updated_after: datetime | None) -> DataFrame:
        name = f"{self.schema}.{table.name}" if self.schema else table.name
        return self._read(
            name,
            self._id_ranges(
                name,
                get_live_column_names(table)[table.key or "order_id"],
                updated_after,
            ),
        )

    def _id_ranges(
        self, table_name: str, column: str, updated_after: datetime | None
    ) -> dict:
        """Return JDBC options that partition the matching rows by ID.

        Spark leaves the first and last ranges unbounded, and the first also includes nulls.
        """
        where_clause = (
            ""
            if updated_after is None
            else f""" WHERE "updated_at" > '{updated_after}'"""
        )
        bounds_query = f'(SELECT MIN("{column}") AS low, MAX("{column}") AS high FROM {table_name}{where_clause}) ids'
        low, high = self._read(bounds_query, {}).first()
        if low is None:
            return {}
        return {
            "partitionColumn": column,
            "lowerBound": low,
            "upperBound": high + 1,
            "numPartitions": self.connections,
        }

    def _read(self, relation: str, partition_options: dict) -> DataFrame:
        options = {
            "fetchsize": 10_000,
            **self.options,
            "preferTimestampNTZ": True,
            **partition_options,
        }
        return (
            self.spark.read.format("jdbc")
            .options(url=self.location, dbtable=relation, **options)
            .load()
        )


def get_live_column_names(table: ShopTable) -> dict[str, str]:
    """Map each declared column that exists in the live table to its source column name."""
    return DATABASE_LOOKUP_COLUMNS.get(table.name) or {
        name: name for name in table.values.names
    }


def get_live_schema(table: ShopTable) -> StructType:
    fields = [
        StructField(source, table.values[name].dataType)
        for name, source in get_live_column_names(table).items()
    ]
    return StructType([*fields, *columns(updated_at=TIME)])


def open_shop(
    spark: SparkSession,
    location: str,
    polled_at: datetime,
    schema: str | None = None,
    **jdbc_options: str,
) -> ShopSource:
    """Create the source for `location`: a JDBC URL, exported tables at `export:<folder>`, or a folder of extracts."""
    if location.startswith("jdbc:"):
        return ShopDatabase(spark, location, polled_at, schema, options=jdbc_options)
    if location.startswith("export:"):
        return ShopExport(spark, location.removeprefix("export:"), polled_at)
    return ShopExtracts(spark, location)


def _filter_after_watermark(
    df: DataFrame, column: str, mark: datetime | None
) -> DataFrame:
    return df if mark is None else df.filter(F.col(column) > timestamp_literal(mark))
