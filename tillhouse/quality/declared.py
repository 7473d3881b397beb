"""Data quality checks declared on the warehouse tables, grouped by layer."""

from datetime import date

from pyspark.sql import functions as F

from tillhouse import domain
from tillhouse.plans.bronze import COLUMN_RENAMES
from tillhouse.quality.assertions import mismatched_totals, undelivered_returns
from tillhouse.quality.audits import RECONCILED_TABLES, row_counts
from tillhouse.quality.checks import (
    ERROR,
    WARN,
    AcceptedValues,
    Assertion,
    Check,
    ExclusiveRanges,
    ExpressionIsTrue,
    InRange,
    NoDateGaps,
    NotEmpty,
    NotNull,
    Relationship,
    RowCount,
    Unique,
    UniqueCombination,
)
from tillhouse.sources.schemas import LOOKUP_TABLES, VERSIONED_TABLES, ShopTable
from tillhouse.sources.shop import ShopSource

SHOP_ROW_FILTER = f"_source_system = '{domain.SHOP_SOURCE}'"

# Required columns and accepted values for the shop, using source table and column names.
SHOP_REQUIRED_COLUMNS = {
    "orders": ("customer_id", "order_date", "status"),
    "payments": ("order_id", "payment_method", "status"),
    "shipments": ("order_id", "carrier", "status"),
    "returns": ("order_id", "reason", "status"),
    "order_items": ("order_id", "product_id", "quantity"),
    "customers": ("email", "loyalty_tier", "valid_from", "is_current"),
    "products": ("product_name", "valid_from", "is_current"),
    "categories": ("name",),
    "suppliers": ("name", "email", "country"),
    "warehouses": ("name", "location", "capacity"),
    "employees": ("email", "warehouse_id"),
}
SHOP_ACCEPTED_VALUES = {
    ("orders", "status"): domain.ORDER_STATUSES,
    ("payments", "payment_method"): domain.PAYMENT_METHODS,
    ("payments", "status"): domain.PAYMENT_STATUSES,
    ("shipments", "carrier"): domain.CARRIERS,
    ("shipments", "status"): domain.SHIPMENT_STATUSES,
    ("returns", "reason"): domain.RETURN_REASONS,
    ("returns", "status"): domain.RETURN_STATUSES,
    ("customers", "loyalty_tier"): domain.LOYALTY_TIERS,
}


def get_bronze_column(table: str, column: str) -> tuple[str, str]:
    """Map a shop source column to its bronze table and column names."""
    return f"bronze_{table}", COLUMN_RENAMES.get(table, {}).get(column, column)


def _not_null_checks(model: str, *columns: str) -> list[Check]:
    return [NotNull(model, column) for column in columns]


def _primary_key_checks(model: str, column: str) -> list[Check]:
    return [Unique(model, column), NotNull(model, column)]


def _dimension_checks(entity: str, *required_columns: str) -> list[Check]:
    model = f"dim_{entity}s"
    natural_key = f"natural_{entity}_id"
    key_checks = [
        *_primary_key_checks(model, f"{entity}_sk"),
        UniqueCombination(model, f"_source_system, {natural_key}"),
    ]
    return [*key_checks, *_not_null_checks(model, natural_key, *required_columns)]


def _order_child_checks(
    entity: str, orphan_severity: str, **accepted_values: tuple[str, ...]
) -> list[Check]:
    model = f"fact_{entity}s"
    return [
        *_primary_key_checks(model, f"{entity}_sk"),
        NotNull(model, "order_sk"),
        Relationship(model, "order_sk", to="fact_orders", severity=orphan_severity),
        *(
            AcceptedValues(model, column, values)
            for column, values in accepted_values.items()
        ),
    ]


def _event_log_checks(model: str, entity: str) -> list[Check]:
    return [
        *_primary_key_checks(model, "event_sk"),
        NotNull(model, f"{entity}_sk"),
        ExpressionIsTrue(model, "valid_to", "valid_to >= valid_from"),
        ExclusiveRanges(model, f"natural_{entity}_id"),
    ]


def _date_key(day: date) -> int:
    return int(f"{day:%Y%m%d}")


SHOP_CODE_CHECKS = [
    AcceptedValues(*get_bronze_column(*column), values)
    for column, values in SHOP_ACCEPTED_VALUES.items()
]
SHOP_BRONZE_CHECKS = [
    *(
        NotNull(*get_bronze_column(table, column))
        for table, columns in SHOP_REQUIRED_COLUMNS.items()
        for column in columns
    ),
    *SHOP_CODE_CHECKS,
    *(
        check
        for table in LOOKUP_TABLES
        for check in _primary_key_checks(f"bronze_{table.name}", table.key)
    ),
    *(
        check
        for table in VERSIONED_TABLES
        for check in _primary_key_checks(f"bronze_{table.name}", "scd_id")
    ),
    *(
        check
        for table in VERSIONED_TABLES
        for check in _not_null_checks(f"bronze_{table.name}", table.key, "valid_from")
    ),
    NotNull("bronze_customers", "customer_id"),
    NotNull("bronze_products", "product_id"),
]

_SHELF_TABLES = ("bronze_grocery_aisles", "bronze_grocery_departments")
_BASKET_TABLES = (
    "bronze_grocery_order_products_prior",
    "bronze_grocery_order_products_train",
)
GROCERY_CONTENT_CHECKS = [
    *(
        RowCount(model)
        for model in (
            *_SHELF_TABLES,
            "bronze_grocery_products",
            "bronze_grocery_orders",
            *_BASKET_TABLES,
        )
    ),
    *(Unique(model, "shelf_id") for model in _SHELF_TABLES),
    *(
        check_cls(model, "name")
        for model in _SHELF_TABLES
        for check_cls in (NotNull, NotEmpty)
    ),
    Unique("bronze_grocery_products", "product_id"),
    *_not_null_checks(
        "bronze_grocery_products", "product_name", "aisle_id", "department_id"
    ),
    Unique("bronze_grocery_orders", "order_id"),
    *_not_null_checks("bronze_grocery_orders", "user_id", "eval_set"),
    AcceptedValues("bronze_grocery_orders", "eval_set", domain.EVAL_SETS),
    *(
        check
        for model in _BASKET_TABLES
        for check in _not_null_checks(model, "add_to_cart_order", "reordered")
    ),
    *(AcceptedValues(model, "reordered", (0, 1)) for model in _BASKET_TABLES),
]
GROCERY_ID_CHECKS = [
    *(NotNull(model, "shelf_id") for model in _SHELF_TABLES),
    NotNull("bronze_grocery_products", "product_id"),
    *_not_null_checks("bronze_grocery_orders", "order_id", "_source_system"),
    *(
        check
        for model in _BASKET_TABLES
        for check in _not_null_checks(model, "order_id", "product_id")
    ),
]

UNIQUE_CONTACT_CHECKS = [
    Unique(
        "dim_customers", "email", severity=WARN, where=f"email != '{domain.UNKNOWN}'"
    ),
    Unique("dim_suppliers", "supplier_email"),
    Unique("dim_suppliers", "supplier_phone"),
    Unique("dim_employees", "email"),
]

_CALENDAR_DAYS = (domain.CALENDAR_END - domain.CALENDAR_START).days + 1
CALENDAR_CHECKS = [
    RowCount("dim_date", low=_CALENDAR_DAYS, high=_CALENDAR_DAYS),
    NoDateGaps("dim_date", "date"),
    *_primary_key_checks("dim_date", "date_id"),
    *_not_null_checks(
        "dim_date",
        "year",
        "quarter",
        "month",
        "day_of_month",
        "day_of_week",
        "is_weekend",
    ),
    InRange(
        "dim_date",
        "date_id",
        _date_key(domain.CALENDAR_START),
        _date_key(domain.CALENDAR_END),
    ),
    InRange("dim_date", "year", domain.CALENDAR_START.year, domain.CALENDAR_END.year),
    InRange("dim_date", "month", 1, 12),
    InRange("dim_date", "day_of_month", 1, 31),
    AcceptedValues("dim_date", "quarter", (1, 2, 3, 4)),
    AcceptedValues("dim_date", "day_of_week", (1, 2, 3, 4, 5, 6, 7)),
    AcceptedValues("dim_date", "is_weekend", (0, 1)),
]

OTHER_FACT_CHECKS = [
    *_order_child_checks(
        "payment",
        WARN,
        payment_method=domain.PAYMENT_METHODS,
        payment_status=domain.PAYMENT_STATUSES,
    ),
    *_order_child_checks(
        "shipment",
        WARN,
        carrier=domain.CARRIERS,
        shipment_status=domain.SHIPMENT_STATUSES,
    ),
    *_order_child_checks(
        "return",
        ERROR,
        return_reason=domain.RETURN_REASONS,
        return_status=domain.RETURN_STATUSES,
    ),
    NotNull("fact_shipments", "warehouse_sk"),
    Relationship("fact_shipments", "warehouse_sk", to="dim_warehouses"),
    *_event_log_checks("fact_orders_history", "order"),
    *_event_log_checks("fact_payment_history", "payment"),
    *_event_log_checks("fact_shipment_history", "shipment"),
    *_event_log_checks("fact_returns_history", "return"),
]

TOTALS_MATCH_LINES = Assertion(
    "fact_orders", "total_amount", "matches_lines", mismatched_totals, severity=WARN
)
RETURNS_WERE_DELIVERED = Assertion(
    "fact_returns", "order_sk", "order_delivered", undelivered_returns
)

MART_CHECKS = [
    *_primary_key_checks("mart_customer_rfm", "customer_sk"),
    AcceptedValues("mart_customer_rfm", "rfm_segment", domain.RFM_SEGMENTS),
    *_primary_key_checks("mart_fulfillment_times", "order_sk"),
    *_primary_key_checks("mart_order_returns_analysis", "return_sk"),
    *_not_null_checks("mart_order_returns_analysis", "order_sk", "return_status"),
    *_not_null_checks("mart_payment_summary", "date_id", "payment_method"),
    AcceptedValues("mart_payment_summary", "payment_method", domain.PAYMENT_METHODS),
    InRange("mart_payment_summary", "success_rate", 0, 1),
    InRange("mart_payment_summary", "failure_rate", 0, 1),
    *_primary_key_checks("mart_product_performance", "product_sk"),
    *_primary_key_checks("mart_return_by_product", "product_sk"),
    InRange("mart_return_by_product", "return_rate", 0, 1),
    *_not_null_checks("mart_sales_by_category", "category_name", "year", "month"),
    InRange("mart_sales_by_category", "total_revenue", low=0),
    InRange("mart_sales_by_category", "return_rate", 0, 1),
    *_primary_key_checks("mart_sales_performance_daily", "date_id"),
]


def value_range_checks(today: date) -> dict[str, InRange]:
    """Return the range checks for amounts, dates and capacities, keyed by rule name."""
    return {
        "order_amount": InRange("fact_orders", "total_amount", low=0),
        "order_date": InRange(
            "fact_orders", "date_id", high=_date_key(today), severity=WARN
        ),
        "product_price": InRange("dim_products", "current_price", low=0),
        "warehouse_capacity": InRange("dim_warehouses", "capacity", low=100),
        "hire_date": InRange("dim_employees", "hire_date", high=today),
    }


def dimension_checks(today: date) -> list[Check]:
    return [
        *_dimension_checks("customer", "phone"),
        *_dimension_checks(
            "product", "product_name", "category_name", "sub_category_name"
        ),
        *_dimension_checks(
            "supplier",
            "supplier_name",
            "supplier_email",
            "supplier_phone",
            "supplier_country",
        ),
        *_dimension_checks(
            "warehouse", "warehouse_name", "warehouse_location", "capacity"
        ),
        *_dimension_checks(
            "employee", "first_name", "last_name", "email", "hire_date", "warehouse_sk"
        ),
        *UNIQUE_CONTACT_CHECKS,
        *(
            check
            for check in value_range_checks(today).values()
            if check.model.startswith("dim_")
        ),
        AcceptedValues(
            "dim_customers", "loyalty_tier", (*domain.LOYALTY_TIERS, domain.UNKNOWN)
        ),
        AcceptedValues(
            "dim_products",
            "_source_system",
            (domain.SHOP_SOURCE, domain.GROCERY_SOURCE),
        ),
        Relationship("dim_employees", "warehouse_sk", to="dim_warehouses"),
    ]


def order_fact_checks(today: date) -> list[Check]:
    """Return the checks for the two largest fact tables. Failing line-item rows may be too numerous to store."""
    line_item_options = {"severity": WARN, "store_failures": False}
    return [
        *_primary_key_checks("fact_orders", "order_sk"),
        NotNull("fact_orders", "customer_sk"),
        AcceptedValues(
            "fact_orders",
            "order_status",
            (*domain.ORDER_STATUSES, domain.NOT_APPLICABLE),
        ),
        *(
            check
            for check in value_range_checks(today).values()
            if check.model == "fact_orders"
        ),
        Relationship(
            "fact_orders",
            "date_id",
            to="dim_date",
            severity=WARN,
            where=SHOP_ROW_FILTER,
        ),
        *_not_null_checks(
            "fact_order_items", "order_item_sk", "order_sk", "product_sk"
        ),
        Unique("fact_order_items", "order_item_sk", limit=1, **line_item_options),
        Relationship(
            "fact_order_items",
            "order_sk",
            to="fact_orders",
            where=SHOP_ROW_FILTER,
            **line_item_options,
        ),
        Relationship(
            "fact_order_items",
            "product_sk",
            to="dim_products",
            where=SHOP_ROW_FILTER,
            **line_item_options,
        ),
    ]


def source_count_checks(shop: ShopSource) -> list[Check]:
    """Return row count reconciliation checks that detect shop rows missing from bronze."""

    def build_count_check(table: ShopTable) -> Check:
        return Assertion(
            f"bronze_{table.name}",
            "*",
            "source_row_count",
            lambda df, tables: row_counts(shop, tables, [table]).filter(
                F.col("status") == ERROR
            ),
        )

    return [build_count_check(table) for table in RECONCILED_TABLES]


def all_checks(today: date, shop: ShopSource | None = None) -> list[Check]:
    """Return the full suite. Source row count reconciliation is skipped if `shop` is not given."""
    return [
        *SHOP_BRONZE_CHECKS,
        *(source_count_checks(shop) if shop else ()),
        *GROCERY_ID_CHECKS,
        *GROCERY_CONTENT_CHECKS,
        *dimension_checks(today),
        *CALENDAR_CHECKS,
        *order_fact_checks(today),
        *OTHER_FACT_CHECKS,
        TOTALS_MATCH_LINES,
        RETURNS_WERE_DELIVERED,
        *MART_CHECKS,
    ]
