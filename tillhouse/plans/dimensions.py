"""Silver dimensions: bronze tables from both sources conformed to a common schema, with hashed surrogate keys."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.domain import (
    CALENDAR_END,
    CALENDAR_START,
    GROCERY_SOURCE,
    NOT_APPLICABLE,
    SHOP_SOURCE,
    UNKNOWN,
)
from tillhouse.functions.dates import date_key, date_literal
from tillhouse.functions.keys import surrogate_key
from tillhouse.functions.text import display_name, loyalty_tier
from tillhouse.operators.joins import skew_aware_join


def customers(shop_customers: DataFrame, grocery_orders: DataFrame) -> DataFrame:
    """Build the customer dimension from both sources. Grocery users have only an ID, taken from their orders."""
    shop_df = shop_customers.select(
        surrogate_key(SHOP_SOURCE, "customer_id").alias("customer_sk"),
        "_source_system",
        F.col("customer_id").cast("string").alias("natural_customer_id"),
        display_name("first_name").alias("first_name"),
        display_name("last_name").alias("last_name"),
        display_name("customer_email").alias("email"),
        display_name("customer_phone").alias("phone"),
        display_name("customer_address").alias("address"),
        loyalty_tier("loyalty_tier").alias("loyalty_tier"),
        F.col("valid_from").alias("customer_since"),
    )
    attributes = (
        "first_name",
        "last_name",
        "email",
        "phone",
        "address",
        "loyalty_tier",
    )
    users_df = grocery_orders.select("user_id").distinct()
    grocery_df = users_df.select(
        surrogate_key(GROCERY_SOURCE, "user_id").alias("customer_sk"),
        F.lit(GROCERY_SOURCE).alias("_source_system"),
        F.col("user_id").cast("string").alias("natural_customer_id"),
        *(F.lit(UNKNOWN).alias(name) for name in attributes),
    )
    return shop_df.unionByName(grocery_df, allowMissingColumns=True)


def products(
    shop_products: DataFrame,
    categories: DataFrame,
    shop_suppliers: DataFrame,
    grocery_products: DataFrame,
    departments: DataFrame,
    aisles: DataFrame,
) -> DataFrame:
    """Build the product dimension from both sources. Grocery departments map to categories, aisles to sub-categories."""
    shop_df = _add_lookup_names(
        shop_products, "entity_id", category=categories, supplier=shop_suppliers
    ).select(
        *_product_identity_columns(SHOP_SOURCE),
        display_name("category").alias("category_name"),
        F.lit(NOT_APPLICABLE).alias("sub_category_name"),
        display_name("supplier").alias("supplier_name"),
        F.col("price").alias("current_price"),
    )
    grocery_df = add_department_and_aisle(grocery_products, departments, aisles).select(
        *_product_identity_columns(GROCERY_SOURCE),
        display_name("department").alias("category_name"),
        display_name("aisle").alias("sub_category_name"),
        F.lit(NOT_APPLICABLE).alias("supplier_name"),
    )
    return shop_df.unionByName(grocery_df, allowMissingColumns=True)


def add_department_and_aisle(
    grocery_products: DataFrame, departments: DataFrame, aisles: DataFrame
) -> DataFrame:
    """Add the raw `department` and `aisle` names to each grocery product."""
    return _add_lookup_names(
        grocery_products, "shelf_id", department=departments, aisle=aisles
    )


def suppliers(rows: DataFrame) -> DataFrame:
    return rows.select(
        *_lookup_identity_columns("supplier"),
        *(
            F.trim(name).alias(f"supplier_{name}")
            for name in ("name", "email", "phone", "country")
        ),
    )


def warehouses(rows: DataFrame) -> DataFrame:
    return rows.select(
        *_lookup_identity_columns("warehouse"),
        F.trim("name").alias("warehouse_name"),
        F.trim("location").alias("warehouse_location"),
        "capacity",
    )


def employees(rows: DataFrame) -> DataFrame:
    return rows.select(
        *_lookup_identity_columns("employee"),
        F.trim("first_name").alias("first_name"),
        F.trim("name").alias("last_name"),
        F.trim("email").alias("email"),
        "hire_date",
        surrogate_key(SHOP_SOURCE, "warehouse_id").alias("warehouse_sk"),
    )


def build_calendar(
    spark: SparkSession,
    start_date: date = CALENDAR_START,
    end_date: date = CALENDAR_END,
) -> DataFrame:
    """Build the date dimension with one row per day in the inclusive range. `day_of_week` starts at 1 for Monday."""
    offsets_df = spark.range((end_date - start_date).days + 1, numPartitions=1)
    dates_df = offsets_df.select(
        F.date_add(date_literal(start_date), F.col("id").cast("int")).alias("date")
    )
    day_of_week = F.weekday("date") + 1
    return dates_df.select(
        date_key("date").alias("date_id"),
        "date",
        F.year("date").alias("year"),
        F.quarter("date").alias("quarter"),
        F.month("date").alias("month"),
        F.dayofmonth("date").alias("day_of_month"),
        day_of_week.alias("day_of_week"),
        F.dayofyear("date").alias("day_of_year"),
        (day_of_week >= 6).cast("int").alias("is_weekend"),
    )


def _add_lookup_names(
    rows: DataFrame, id_column: str, **lookups: DataFrame
) -> DataFrame:
    """Left join each lookup table on `<entity>_id`, adding its `name` column as `<entity>`."""
    for entity, lookup_df in lookups.items():
        rows = skew_aware_join(
            rows,
            lookup_df.select(id_column, "name").toDF(f"{entity}_id", entity),
            f"{entity}_id",
            "left",
        )
    return rows


def _product_identity_columns(source: str) -> list[Column | str]:
    return [
        surrogate_key(source, "product_id").alias("product_sk"),
        "_source_system",
        F.col("product_id").cast("string").alias("natural_product_id"),
        display_name("product_name").alias("product_name"),
    ]


def _lookup_identity_columns(entity: str) -> list[Column | str]:
    return [
        surrogate_key(SHOP_SOURCE, "entity_id").alias(f"{entity}_sk"),
        "_source_system",
        F.col("entity_id").alias(f"natural_{entity}_id"),
    ]
