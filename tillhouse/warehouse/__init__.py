"""Warehouse table definitions and load orchestration."""

from tillhouse.warehouse.preview import Preview
from tillhouse.warehouse.store import Warehouse

__all__ = ["Preview", "Warehouse"]
