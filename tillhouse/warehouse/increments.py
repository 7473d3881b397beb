"""Expand the incremental inputs of the two silver tables that cannot be updated from new bronze rows alone."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.domain import Tables
from tillhouse.functions.keys import null_safe_equal
from tillhouse.operators.sets import union_all
from tillhouse.warehouse.models import LINE_KEY

PRODUCT_LOOKUPS = {
    "bronze_categories": "category_id",
    "bronze_suppliers": "supplier_id",
}


def affected_products(
    new: dict[str, DataFrame], tables: Tables
) -> dict[str, DataFrame]:
    """Return new products and those with a newly loaded category or supplier, plus both lookup tables in full."""
    affected_dfs = [new["bronze_products"]] if "bronze_products" in new else []
    for lookup, foreign_key in PRODUCT_LOOKUPS.items():
        if lookup in new:
            ids = new[lookup].select(F.col("entity_id").alias(foreign_key))
            affected_dfs.append(
                tables["bronze_products"].join(ids, foreign_key, "left_semi")
            )
    return {"bronze_products": union_all(affected_dfs).distinct()} | {
        name: tables[name] for name in PRODUCT_LOOKUPS
    }


def complete_items(new: dict[str, DataFrame], tables: Tables) -> dict[str, DataFrame]:
    """Return all order lines for each (order, product) key that has a new line.

    In bronze, new lines replace existing ones with the same key, except that lines with a null id are appended.
    """
    new_lines = new["bronze_order_items"]
    has_null_id = F.col("order_id").isNull() | F.col("product_id").isNull()
    key_aliases = [f"new_{name}" for name in LINE_KEY]
    affected_keys = (
        new_lines.filter(has_null_id).select(*LINE_KEY).distinct().toDF(*key_aliases)
    )
    null_id_lines = (
        tables["bronze_order_items"]
        .filter(has_null_id)
        .join(affected_keys, null_safe_equal(LINE_KEY, key_aliases), "left_semi")
    )
    return {
        "bronze_order_items": new_lines.filter(~has_null_id).unionByName(null_id_lines)
    }
