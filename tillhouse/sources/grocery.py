"""Readers for the static grocery data: six CSV datasets or their Parquet landing tables."""

from abc import ABC, abstractmethod
from dataclasses import dataclass
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillhouse.operators.sets import create_empty_df
from tillhouse.sources.schemas import BASKET_LINE_SCHEMA, GROCERY_SCHEMAS, TEXT, columns
from tillhouse.storage.files import list_files, listing_digest

# Maps each dataset to its landing table, plus a discriminator column and value where two datasets share a table.
LANDING_TABLES = {
    "aisles": ("grocery_shelves", {"kind": "aisle"}),
    "departments": ("grocery_shelves", {"kind": "department"}),
    "products": ("grocery_products", {}),
    "orders": ("grocery_orders", {}),
    "order_products_prior": ("grocery_order_products", {"file_set": "prior"}),
    "order_products_train": ("grocery_order_products", {"file_set": "train"}),
}

# RFC 4180 quoting, preserving leading and trailing whitespace.
CSV_OPTIONS = {
    "header": True,
    "quote": '"',
    "escape": '"',
    "encoding": "UTF-8",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


@dataclass(frozen=True)
class GrocerySource(ABC):
    spark: SparkSession

    @abstractmethod
    def read(self, name: str) -> DataFrame:
        """Read the named dataset with its schema from `GROCERY_SCHEMAS`."""

    @abstractmethod
    def fingerprint(self, name: str) -> str:
        """Return a fingerprint that changes whenever the dataset changes."""


class EmptyGrocerySource(GrocerySource):
    """A source of six empty datasets, for a warehouse that holds only shop data."""

    def read(self, name: str) -> DataFrame:
        return create_empty_df(self.spark, GROCERY_SCHEMAS[name])

    def fingerprint(self, name: str) -> str:
        return "none"


@dataclass(frozen=True)
class GroceryFolder(GrocerySource):
    folder: str

    @abstractmethod
    def path(self, name: str) -> str:
        """Return the path of the named dataset."""

    def fingerprint(self, name: str) -> str:
        return str(
            list_files(self.spark, self.path(name)).agg(listing_digest()).first()[0]
        )


class GroceryTables(GroceryFolder):
    """Parquet tables `grocery_<name>.parquet`. Aisles and departments share a table, as do the two basket datasets."""

    def path(self, name: str) -> str:
        return f"{self.folder}/{LANDING_TABLES[name][0]}.parquet"

    def read(self, name: str) -> DataFrame:
        discriminators = LANDING_TABLES[name][1]
        schema = StructType(
            [*GROCERY_SCHEMAS[name], *columns(**dict.fromkeys(discriminators, TEXT))]
        )
        df = self.spark.read.schema(schema).parquet(self.path(name))
        for column, value in discriminators.items():
            df = df.filter(F.col(column) == value).drop(column)
        return df

    def all_basket_lines(self) -> DataFrame:
        """Read the basket lines of every `file_set`, including those the warehouse does not load."""
        return self.spark.read.schema(BASKET_LINE_SCHEMA).parquet(
            self.path("order_products_prior")
        )


@dataclass(frozen=True)
class GroceryCsv(GroceryFolder):
    """CSV files with headers, stored as a file or folder named `<name>.csv`.

    An empty field is read as null and `""` as an empty string. A header or value that does not match the schema fails
    the read, so malformed data is never silently converted to null.
    """

    line_separator: str = "\n"

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}.csv"

    def read(self, name: str) -> DataFrame:
        schema = GROCERY_SCHEMAS[name]
        reader = self.spark.read.schema(schema).options(
            **CSV_OPTIONS, mode="FAILFAST", enforceSchema=False
        )
        # Spark reads empty fields as nullValue, then nulls every value equal to it, so it must not match real data.
        reader = reader.options(nullValue=uuid4().hex, emptyValue="")
        # Only string columns can contain line breaks. The large basket files have none, so they stay splittable.
        if any(field.dataType == TEXT for field in schema):
            reader = reader.options(multiLine=True, lineSep=self.line_separator)
        return reader.csv(self.path(name))

    def write(self, name: str, df: DataFrame) -> None:
        """Write a new CSV dataset that round-trips losslessly through `read`."""
        writer = df.select(*GROCERY_SCHEMAS[name].names).write.options(
            **CSV_OPTIONS, lineSep=self.line_separator
        )
        writer.options(nullValue="", emptyValue='""').csv(self.path(name))
