"""A retail sales warehouse on Spark: snapshots, bronze, silver and gold tables, quality checks, reports and streams."""

__version__ = "0.1.0"
