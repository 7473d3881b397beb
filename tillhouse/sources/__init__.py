"""The warehouse's two source systems: a live shop and a static grocery dataset."""

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import SparkSession

from tillhouse.sources.grocery import GrocerySource, GroceryTables, EmptyGrocerySource
from tillhouse.sources.shop import ShopExtracts, ShopSource


@dataclass(frozen=True)
class Sources:
    """The input sources for a pipeline run."""

    spark: SparkSession
    shop: ShopSource
    grocery: GrocerySource

    @classmethod
    def from_folder(
        cls, spark: SparkSession, folder: str, until: datetime | None = None
    ) -> "Sources":
        """Create both sources from the Parquet tables in `folder`, with shop data as of `until`."""
        return cls(
            spark, ShopExtracts(spark, folder, until), GroceryTables(spark, folder)
        )

    @classmethod
    def shop_only(
        cls, spark: SparkSession, folder: str, until: datetime | None = None
    ) -> "Sources":
        """Create sources like `from_folder`, but without the grocery data, which most marts and reports do not use."""
        return cls(spark, ShopExtracts(spark, folder, until), EmptyGrocerySource(spark))
