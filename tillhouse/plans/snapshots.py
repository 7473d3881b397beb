"""Snapshots: SCD Type 2 history for rows that the shop source updates in place."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.dates import timestamp_literal
from tillhouse.operators.history import extend_versions, find_versions, replay_versions
from tillhouse.sources.schemas import ShopTable


def build_versions(
    table: ShopTable, extracts_df: DataFrame, skewed_like: DataFrame | None = None
) -> DataFrame:
    """Build one version for each key's first extract and for each later extract that changes a tracked column."""
    versions_df = find_versions(
        extracts_df, table.key, "extracted_at", table.tracked, skewed_like=skewed_like
    )
    return _add_scd_id(table, versions_df)


def get_changed_versions(
    table: ShopTable, existing_df: DataFrame, extracts_df: DataFrame
) -> DataFrame:
    """Return the existing versions closed by newer extracts, along with the new versions they open."""
    return _add_scd_id(
        table,
        extend_versions(
            existing_df, extracts_df, table.key, "extracted_at", table.tracked
        ),
    )


def replayed_versions(
    table: ShopTable, existing_df: DataFrame, extracts_df: DataFrame, since: datetime
) -> DataFrame:
    """Rebuild the versions valid at or after `since`, given all extracts after that time."""
    return _add_scd_id(
        table,
        replay_versions(
            existing_df, extracts_df, table.key, "extracted_at", table.tracked, since
        ),
    )


def collapse_versions_after(
    table: ShopTable, existing_df: DataFrame, cutoff: datetime
) -> DataFrame:
    """Cap validity timestamps at `cutoff`, collapsing each key's later versions into its latest one."""
    valid_from = F.least("valid_from", timestamp_literal(cutoff))
    valid_to = F.when(
        F.col("valid_to").isNotNull(), F.least("valid_to", timestamp_literal(cutoff))
    )
    return _add_scd_id(
        table,
        existing_df.filter(~valid_from.eqNullSafe(valid_to)).withColumns(
            {"valid_from": valid_from, "valid_to": valid_to}
        ),
    )


def get_open_versions(history_df: DataFrame) -> DataFrame:
    """Return the current version of each key."""
    return history_df.filter(F.col("valid_to").isNull())


def _add_scd_id(table: ShopTable, history_df: DataFrame) -> DataFrame:
    # Concatenate the key and `valid_from` rather than hashing them: the result cannot collide and compresses well.
    scd_id = F.concat_ws("@", table.key, "valid_from")
    return history_df.select(
        *table.values.names,
        "updated_at",
        scd_id.alias("scd_id"),
        "valid_from",
        "valid_to"
    )
