"""Catalog of warehouse tables. Each depends only on earlier layers, so tables within a layer load in parallel."""

from collections.abc import Iterable

from tillhouse.plans import dimensions, facts, marts, order_lifecycle, sold_lines
from tillhouse.sources.schemas import (
    CUSTOMERS,
    GROCERY_SCHEMAS,
    PRODUCTS,
    SHOP_TABLES,
    VERSIONED_TABLES,
)
from tillhouse.warehouse.increments import affected_products, complete_items
from tillhouse.warehouse.models import (
    BronzeCurrent,
    BronzeGrocery,
    BronzeLineLog,
    BronzeVersions,
    Calendar,
    EventLog,
    Gold,
    ItemFact,
    Model,
    Silver,
    Snapshot,
    VersionFact,
)

SNAPSHOT_MODELS = [Snapshot(table) for table in VERSIONED_TABLES]

BRONZE_MODELS = [
    *(
        BronzeVersions(table) if table.tracked else BronzeCurrent(table)
        for table in SHOP_TABLES
    ),
    *(BronzeGrocery(dataset) for dataset in GROCERY_SCHEMAS),
]

SILVER_MODELS = [
    ItemFact(
        "fact_order_items",
        facts.order_items,
        inputs=[
            "bronze_order_items",
            "bronze_grocery_order_products_prior",
            "bronze_grocery_order_products_train",
        ],
        # order_item_sk is null when either id is null, so it cannot be used as the key.
        key=["_source_system", "order_sk", "product_sk"],
        order_by=["order_item_sk"],
        entity="order",
        widen=complete_items,
    ),
    VersionFact(
        "fact_orders",
        facts.orders,
        ["bronze_orders", "bronze_grocery_orders"],
        ["order_sk"],
        entity="order",
    ),
    VersionFact(
        "fact_payments",
        facts.payments,
        ["bronze_payments"],
        key=["payment_sk"],
        entity="payment",
    ),
    VersionFact(
        "fact_shipments",
        facts.shipments,
        ["bronze_shipments"],
        key=["shipment_sk"],
        entity="shipment",
    ),
    VersionFact(
        "fact_returns",
        facts.returns,
        ["bronze_returns"],
        key=["return_sk"],
        entity="return",
    ),
    EventLog(
        "fact_orders_history",
        facts.order_history,
        ["bronze_orders"],
        ["event_sk"],
        entity="order",
    ),
    EventLog(
        "fact_payment_history",
        facts.payment_history,
        ["bronze_payments"],
        ["event_sk"],
        entity="payment",
    ),
    EventLog(
        "fact_shipment_history",
        facts.shipment_history,
        ["bronze_shipments"],
        ["event_sk"],
        entity="shipment",
    ),
    EventLog(
        "fact_returns_history",
        facts.return_history,
        ["bronze_returns"],
        ["event_sk"],
        entity="return",
    ),
    Silver(
        "dim_customers",
        dimensions.customers,
        inputs=["bronze_customers", "bronze_grocery_orders"],
        key=["customer_sk"],
        entity="customer",
    ),
    Silver(
        "dim_products",
        dimensions.products,
        inputs=[
            "bronze_products",
            "bronze_categories",
            "bronze_suppliers",
            "bronze_grocery_products",
            "bronze_grocery_departments",
            "bronze_grocery_aisles",
        ],
        key=["product_sk"],
        entity="product",
        widen=affected_products,
    ),
    Silver(
        "dim_suppliers",
        dimensions.suppliers,
        ["bronze_suppliers"],
        key=["supplier_sk"],
        entity="supplier",
    ),
    Silver(
        "dim_warehouses",
        dimensions.warehouses,
        ["bronze_warehouses"],
        key=["warehouse_sk"],
        entity="warehouse",
    ),
    Silver(
        "dim_employees",
        dimensions.employees,
        ["bronze_employees"],
        key=["employee_sk"],
        entity="employee",
    ),
    Calendar(),
]

GOLD_MODELS = [
    Gold(
        "mart_sales_by_category",
        marts.sales_by_category,
        inputs=[
            "fact_order_items",
            "fact_orders",
            "dim_products",
            "fact_returns",
            "dim_date",
        ],
        order_by=["year", "month", "category_name"],
    ),
    Gold(
        "mart_product_performance",
        marts.product_performance,
        inputs=["dim_products", "fact_order_items", "fact_returns"],
        order_by=["product_sk"],
    ),
    Gold(
        "mart_return_by_product",
        marts.return_by_product,
        inputs=["dim_products", "fact_order_items", "fact_returns"],
        order_by=["product_sk"],
    ),
    Gold(
        "mart_fulfillment_times",
        marts.fulfillment_times,
        inputs=["fact_orders_history", "fact_shipments", "dim_warehouses"],
        order_by=["order_sk"],
    ),
    Gold(
        "mart_order_returns_analysis",
        marts.order_returns_analysis,
        inputs=["fact_returns", "fact_orders", "dim_customers"],
        order_by=["return_sk"],
    ),
    Gold(
        "mart_payment_summary",
        marts.payment_summary,
        inputs=["fact_payments", "dim_date"],
        order_by=["date_id", "payment_method"],
    ),
    Gold(
        "mart_sales_performance_daily",
        marts.sales_performance_daily,
        inputs=["fact_orders", "dim_date"],
        order_by=["date_id"],
    ),
    Gold(
        "mart_customer_rfm",
        marts.customer_rfm,
        inputs=["dim_customers", "fact_orders"],
        dated=True,
    ),
]

# Large tables that no scheduled model depends on. They are loaded only when a run explicitly selects them.
ON_DEMAND_MODELS = [
    BronzeLineLog(),
    Gold(
        "order_accumulating_snapshot",
        order_lifecycle.accumulating_snapshot,
        inputs=[
            "bronze_orders",
            "bronze_order_items",
            "bronze_payments",
            "bronze_shipments",
            "bronze_returns",
        ],
    ),
    Gold(
        "order_lines_as_sold",
        sold_lines.lines_as_sold,
        inputs=[
            "bronze_order_line_log",
            "bronze_orders",
            "bronze_categories",
            "bronze_suppliers",
        ],
        extracts=[PRODUCTS, CUSTOMERS],
    ),
]

# Maps each snapshotted shop table to its event log.
HISTORY_FACTS = {
    "orders": "fact_orders_history",
    "payments": "fact_payment_history",
    "shipments": "fact_shipment_history",
    "returns": "fact_returns_history",
}
# Fact tables built from snapshots, so incremental and full loads produce the same result.
VERSION_FACTS = (
    *(f"fact_{entity}" for entity in HISTORY_FACTS),
    *HISTORY_FACTS.values(),
)

SCHEDULED_MODELS = [*SNAPSHOT_MODELS, *BRONZE_MODELS, *SILVER_MODELS, *GOLD_MODELS]
MODELS: dict[str, Model] = {
    model.name: model for model in (*SCHEDULED_MODELS, *ON_DEMAND_MODELS)
}


def names(models: Iterable[Model]) -> list[str]:
    return [model.name for model in models]


def include_upstream(tables: Iterable[str]) -> set[str]:
    """Return the given table names and all their transitive upstream dependencies."""
    return {
        table
        for name in tables
        for table in (name, *include_upstream(MODELS[name].inputs))
    }
