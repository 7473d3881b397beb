"""The command line: one subcommand for each job that a scheduler or an operator starts.

The exit status is 1 if a run was refused, or a check or a freshness limit ended in error, so that a scheduler can hold
back what follows.
"""

import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.domain import Tables
from tillhouse.quality import audits, declared
from tillhouse.quality.checks import ERROR, PASS
from tillhouse.quality.suite import run_checks, store_failing_rows
from tillhouse.reports import customers, grocery, orders, products, sales, service
from tillhouse.reports.reorder_model import fit_reorder_model
from tillhouse.session import build_session
from tillhouse.sources import Sources
from tillhouse.sources.grocery import GroceryCsv, GroceryTables, EmptyGrocerySource
from tillhouse.sources.shop import ShopSource, open_shop
from tillhouse.storage.scratch import materialize_measured
from tillhouse.storage.table import Table
from tillhouse.streaming.job import TABLE_NAMES, StreamJob, read_extracts
from tillhouse.streaming.orders import CurrentOrders, OrderHistory
from tillhouse.streaming.payments import PaymentMatches
from tillhouse.streaming.sales import CategoryRevenue, DailySales
from tillhouse.warehouse import Warehouse
from tillhouse.warehouse.catalog import MODELS, SCHEDULED_MODELS
from tillhouse.warehouse.models import LAYERS
from tillhouse.warehouse.store import RunOutOfOrder

log = logging.getLogger(__name__)

# Session settings with this prefix are passed to the JDBC source, which keeps passwords off the command line.
JDBC_CONF_PREFIX = "spark.tillhouse.jdbc."

REPORTS: dict[str, Callable[[Tables, date], DataFrame]] = {
    "sales_overview": lambda tables, _: sales.daily_sales_overview(tables),
    "category_contribution": lambda tables, _: sales.category_contribution(tables),
    "category_trend": lambda tables, _: sales.category_trend(tables),
    "category_buyers": lambda tables, _: sales.buyers_by_period(
        sales.buyer_sketches(tables)
    ),
    "category_hierarchy": lambda tables, _: products.category_hierarchy(tables),
    "category_tree_revenue": lambda tables, _: products.category_tree_revenue(tables),
    "best_sellers": lambda tables, _: products.best_sellers(tables),
    "supplier_scorecard": lambda tables, _: products.supplier_scorecard(tables),
    "order_backlog": orders.daily_backlog,
    "status_transitions": lambda tables, _: orders.status_transitions(
        tables["fact_orders_history"]
    ),
    "warehouse_lead_times": lambda tables, _: orders.lead_times_by_warehouse(
        tables["fact_orders_history"], tables
    ),
    "lead_time_quantiles": lambda tables, _: orders.lead_time_quantiles(
        tables["fact_orders_history"]
    ),
    "payment_findings": lambda tables, _: orders.payment_findings(tables),
    "transit_times": lambda tables, _: service.transit_times(tables),
    "return_decision_times": lambda tables, _: service.return_decision_times(tables),
    "refund_times": lambda tables, _: service.refund_times(tables),
    "segment_overview": lambda tables, _: customers.segment_overview(tables),
    "cohort_retention": lambda tables, _: customers.cohort_retention(tables),
    "rfm_clusters": customers.rfm_clusters,
    "duplicate_customers": lambda tables, _: customers.find_duplicate_groups(tables),
    "reorder_rates": lambda tables, _: grocery.reorder_rates(tables),
    "bought_together": lambda tables, _: grocery.bought_together(tables),
    "reorder_predictions": lambda tables, _: fit_reorder_model(
        tables["bronze_grocery_orders"], grocery.basket_lines(tables)
    ).predictions(),
}

STREAMS: dict[str, type[StreamJob]] = {
    "current_orders": CurrentOrders,
    "order_history": OrderHistory,
    "daily_sales": DailySales,
    "payment_matches": PaymentMatches,
    "category_revenue": CategoryRevenue,
}


def main(
    arguments: Sequence[str] | None = None, spark: SparkSession | None = None
) -> int:
    options = _build_parser().parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tillhouse").setLevel(logging.INFO)
    try:
        failed = options.command(spark or build_session(), options)
    except RunOutOfOrder as refusal:
        log.error("%s", refusal)
        return 1
    return 1 if failed else 0


def load(spark: SparkSession, options: Namespace) -> bool:
    """Bring the warehouse up to date. To finish a run that stopped, repeat it with the same --at."""
    Warehouse(spark, options.warehouse).run(
        _build_sources(spark, options),
        options.at,
        _resolve_table_names(options),
        options.rebuild,
    )
    return options.check and check(spark, options)


def rewind(spark: SparkSession, options: Namespace) -> None:
    """Recover from a run that was stamped too late: keep the history, and rebuild the rest at --at."""
    Warehouse(spark, options.warehouse).rewind(
        _build_sources(spark, options), options.at
    )


def refresh(spark: SparkSession, options: Namespace) -> None:
    """Forget all history and rebuild every table from the sources as they stand."""
    Warehouse(spark, options.warehouse).full_refresh(
        _build_sources(spark, options), options.at
    )


def backfill(spark: SparkSession, options: Namespace) -> None:
    """Recompute one year of the daily sales mart from the shop."""
    sources = Sources(spark, _shop(spark, options), EmptyGrocerySource(spark))
    Warehouse(spark, options.warehouse).backfill_daily_sales(
        sources, options.at, options.year
    )


def check(spark: SparkSession, options: Namespace) -> bool:
    """Run the declared checks on the stored tables and show those that did not pass."""
    warehouse = Warehouse(spark, options.warehouse)
    suite = declared.all_checks(
        options.at.date(), _shop(spark, options) if options.shop else None
    )
    tables = _resolve_table_names(options)
    chosen = [one for one in suite if one.model in tables]
    outcome = run_checks(warehouse, chosen)
    outcome.summary.filter(F.col("status") != PASS).orderBy(
        "model", "column_name"
    ).show(len(chosen), truncate=False)
    if options.store_failures:
        store_failing_rows(warehouse, outcome, options.store_failures)
    return not outcome.passed


def freshness(spark: SparkSession, options: Namespace) -> bool:
    """Show how old the newest record of each monitored shop table is."""
    ages = audits.check_freshness(_shop(spark, options), options.at)
    stored, found = materialize_measured(
        ages, errors=F.count_if(F.col("status") == ERROR)
    )
    stored.orderBy("source_table").show(truncate=False)
    return found["errors"] > 0


def report(spark: SparkSession, options: Namespace) -> None:
    """Compute a report from the stored tables."""
    _write_or_show(
        REPORTS[options.name](Warehouse(spark, options.warehouse), options.at.date()),
        options,
    )


def sql(spark: SparkSession, options: Namespace) -> None:
    """Run a Spark SQL query on the stored tables. That of a streaming job is called stream_<name>."""
    warehouse = Warehouse(spark, options.warehouse)
    warehouse.create_views()
    for name in STREAMS:
        table = Table(spark, f"{_stream_location(warehouse, name)}/result")
        if table.exists:
            table.read().createOrReplaceTempView(f"stream_{name}")
    _write_or_show(spark.sql(options.query), options)


def stream(spark: SparkSession, options: Namespace) -> None:
    """Follow the extracts that land in <landing>/shop_<table>, keeping a table in <warehouse>/streams/<name>."""
    kind = STREAMS[options.name]
    warehouse = Warehouse(spark, options.warehouse)
    static = [sales.product_categories(warehouse)] if kind is CategoryRevenue else []
    job = kind(
        spark,
        _stream_location(warehouse, options.name),
        *static,
        free_after=options.free_after,
    )
    streams = [
        read_extracts(spark, f"{options.landing}/shop_{table.name}", table)
        for table in job.reads
    ]
    if options.every:
        job.start(*streams, processingTime=options.every).awaitTermination()
    else:
        job.catch_up(*streams)


def unused(spark: SparkSession, options: Namespace) -> None:
    """List the paths that no table or stream has needed for the grace period, for a retention job to remove."""
    warehouse = Warehouse(spark, options.warehouse)
    streamed = [
        Table(spark, f"{_stream_location(warehouse, job)}/{name}")
        for job in STREAMS
        for name in TABLE_NAMES
    ]
    for table in [*map(warehouse.table, MODELS), *streamed]:
        for path in table.unused_paths(options.grace):
            print(path)


def _shop(spark: SparkSession, options: Namespace) -> ShopSource:
    settings = spark.conf.getAll.items()
    jdbc = {
        name.removeprefix(JDBC_CONF_PREFIX): value
        for name, value in settings
        if name.startswith(JDBC_CONF_PREFIX)
    }
    return open_shop(spark, options.shop, options.at, **jdbc)


def _build_sources(spark: SparkSession, options: Namespace) -> Sources:
    if options.no_grocery:
        files = EmptyGrocerySource(spark)
    else:
        files = (
            GroceryCsv(spark, options.grocery_csv)
            if options.grocery_csv
            else GroceryTables(spark, options.grocery)
        )
    return Sources(spark, _shop(spark, options), files)


def _resolve_table_names(options: Namespace) -> set[str]:
    in_layers = {
        model.name for model in SCHEDULED_MODELS if model.layer in options.tables
    }
    return in_layers | (set(options.tables) - set(LAYERS))


def _stream_location(warehouse: Warehouse, name: str) -> str:
    return f"{warehouse.location}/streams/{name}"


def _write_or_show(rows: DataFrame, options: Namespace) -> None:
    if options.output:
        rows.write.parquet(options.output)
    else:
        rows.show(options.show, truncate=False)


def hours(text: str) -> timedelta:
    return timedelta(hours=float(text))


def _build_parser() -> ArgumentParser:
    stored, timed, shop, files, chosen, failures, output = (
        ArgumentParser(add_help=False) for _ in range(7)
    )
    now = datetime.now(UTC).replace(tzinfo=None, microsecond=0)
    stored.add_argument("--warehouse", required=True, help="folder of the warehouse")
    timed.add_argument(
        "--at",
        type=datetime.fromisoformat,
        default=now,
        help="run time on the shop's clock (now, UTC)",
    )
    shop.add_argument(
        "--shop",
        required=True,
        help="folder of extracts, JDBC URL, or export:<folder of its tables>",
    )
    one_of = files.add_mutually_exclusive_group(required=True)
    one_of.add_argument("--grocery", help="folder of the grocery Parquet tables")
    one_of.add_argument("--grocery-csv", help="folder of the six grocery CSV data sets")
    one_of.add_argument(
        "--no-grocery", action="store_true", help="keep the grocery tables empty"
    )
    chosen.add_argument(
        "--tables",
        nargs="+",
        choices=[*LAYERS, *MODELS],
        default=LAYERS,
        metavar="NAME",
        help="tables or whole layers",
    )
    failures.add_argument(
        "--store-failures",
        metavar="FOLDER",
        help="keep the failing rows of each check there",
    )
    output.add_argument(
        "--output", help="write the whole result as Parquet to this new folder"
    )
    output.add_argument(
        "--show",
        type=int,
        default=40,
        help="without --output, the number of rows to print",
    )

    parser = ArgumentParser(
        prog="tillhouse", description="A retail sales warehouse on Spark."
    )
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def add(command: Callable, *shared: ArgumentParser) -> ArgumentParser:
        added = commands.add_parser(
            command.__name__,
            parents=shared,
            help=command.__doc__,
            description=command.__doc__,
        )
        added.set_defaults(command=command)
        return added

    loading = add(load, stored, shop, files, timed, chosen, failures)
    loading.add_argument(
        "--rebuild",
        action="store_true",
        help="ignore all high-water marks, but keep the history",
    )
    loading.add_argument(
        "--check",
        action="store_true",
        help="then run the declared checks on the loaded tables",
    )
    add(rewind, stored, shop, files, timed)
    add(refresh, stored, shop, files, timed)
    add(backfill, stored, shop, timed).add_argument("year", type=int)
    checking = add(check, stored, timed, chosen, failures)
    checking.add_argument("--shop", help="also compare row counts with this shop")
    add(freshness, shop, timed)
    add(report, stored, timed, output).add_argument("name", choices=REPORTS)
    add(sql, stored, output).add_argument("query")
    streaming = add(stream, stored)
    streaming.add_argument("name", choices=STREAMS)
    streaming.add_argument(
        "--landing", required=True, help="folder in which extracts land"
    )
    streaming.add_argument(
        "--every",
        help="keep running at an interval such as '5 minutes', not only until caught up",
    )
    streaming.add_argument(
        "--free-after",
        type=hours,
        metavar="HOURS",
        help="remove its replaced files after so long",
    )
    add(unused, stored).add_argument(
        "--grace",
        type=hours,
        default="24",
        metavar="HOURS",
        help="time left to readers",
    )
    return parser
