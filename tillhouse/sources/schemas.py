"""Explicit schemas for all source tables. Schemas are never inferred."""

from dataclasses import dataclass

from pyspark.sql.types import (
    BooleanType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

ID = LongType()
INT = IntegerType()
TEXT = StringType()
TIME = TimestampNTZType()
PRICE = DecimalType(10, 2)
SUM = DecimalType(12, 2)


def columns(**column_types) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in column_types.items()]
    )


@dataclass(frozen=True)
class ShopTable:
    """A shop source table. `key` is its ID column, if any; a change in a `tracked` column creates a new version."""

    name: str
    key: str | None
    values: StructType
    tracked: tuple[str, ...] = ()

    @property
    def schema(self) -> StructType:
        """The table's data columns, followed by the source update timestamp and the extraction timestamp."""
        return StructType([*self.values, *columns(updated_at=TIME, extracted_at=TIME)])


ORDERS = ShopTable(
    "orders",
    "order_id",
    columns(
        order_id=ID, customer_id=ID, order_date=TIME, status=TEXT, total_amount=SUM
    ),
    tracked=("status", "total_amount"),
)
PAYMENTS = ShopTable(
    "payments",
    "payment_id",
    columns(
        payment_id=ID,
        order_id=ID,
        payment_method=TEXT,
        amount=SUM,
        payment_date=TIME,
        status=TEXT,
    ),
    tracked=("status", "amount"),
)
SHIPMENTS = ShopTable(
    "shipments",
    "shipment_id",
    columns(
        shipment_id=ID,
        order_id=ID,
        warehouse_id=ID,
        shipment_date=TIME,
        carrier=TEXT,
        status=TEXT,
    ),
    tracked=("status", "carrier", "warehouse_id"),
)
RETURNS = ShopTable(
    "returns",
    "return_id",
    columns(
        return_id=ID,
        order_id=ID,
        customer_id=ID,
        return_date=TIME,
        reason=TEXT,
        status=TEXT,
    ),
    tracked=("status", "reason"),
)
ORDER_ITEMS = ShopTable(
    "order_items",
    None,
    columns(order_id=ID, product_id=ID, quantity=INT, unit_price=PRICE, subtotal=SUM),
)
CUSTOMERS = ShopTable(
    "customers",
    "customer_id",
    columns(
        customer_id=ID,
        first_name=TEXT,
        last_name=TEXT,
        email=TEXT,
        phone=TEXT,
        address=TEXT,
        loyalty_tier=TEXT,
        valid_from=TIME,
        valid_to=TIME,
        is_current=BooleanType(),
    ),
)
PRODUCTS = ShopTable(
    "products",
    "product_id",
    columns(
        product_id=ID,
        product_name=TEXT,
        category_id=ID,
        supplier_id=ID,
        price=PRICE,
        valid_from=TIME,
        valid_to=TIME,
        is_current=BooleanType(),
    ),
)

# The four lookup tables share one schema; columns that do not apply to an entity are null.
LOOKUP_SCHEMA = columns(
    entity_id=ID,
    name=TEXT,
    parent_category_id=ID,
    email=TEXT,
    phone=TEXT,
    country=TEXT,
    location=TEXT,
    capacity=INT,
    first_name=TEXT,
    hire_date=DateType(),
    warehouse_id=ID,
)
CATEGORIES = ShopTable("categories", "entity_id", LOOKUP_SCHEMA)
SUPPLIERS = ShopTable("suppliers", "entity_id", LOOKUP_SCHEMA)
WAREHOUSES = ShopTable("warehouses", "entity_id", LOOKUP_SCHEMA)
EMPLOYEES = ShopTable("employees", "entity_id", LOOKUP_SCHEMA)

VERSIONED_TABLES = (ORDERS, PAYMENTS, SHIPMENTS, RETURNS)
LOOKUP_TABLES = (CATEGORIES, SUPPLIERS, WAREHOUSES, EMPLOYEES)
SHOP_TABLES = (*VERSIONED_TABLES, ORDER_ITEMS, CUSTOMERS, PRODUCTS, *LOOKUP_TABLES)

SHELF_SCHEMA = columns(shelf_id=ID, name=TEXT)
BASKET_LINE_SCHEMA = columns(
    order_id=ID, product_id=ID, add_to_cart_order=INT, reordered=INT
)
GROCERY_SCHEMAS = {
    "aisles": SHELF_SCHEMA,
    "departments": SHELF_SCHEMA,
    "products": columns(
        product_id=ID, product_name=TEXT, aisle_id=ID, department_id=ID
    ),
    "orders": columns(
        order_id=ID,
        user_id=ID,
        eval_set=TEXT,
        order_number=INT,
        order_day_of_week=INT,
        order_hour_of_day=INT,
        days_since_prior_order=DoubleType(),
    ),
    "order_products_prior": BASKET_LINE_SCHEMA,
    "order_products_train": BASKET_LINE_SCHEMA,
}
