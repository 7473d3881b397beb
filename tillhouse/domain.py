"""Business domain constants: source system identifiers, code lists and the reporting calendar."""

from datetime import date, datetime
from typing import Protocol

from pyspark.sql import DataFrame


class Tables(Protocol):
    """Protocol for looking up warehouse tables by name, satisfied by a `Warehouse`, a `Preview` or a plain dict."""

    def __getitem__(self, name: str, /) -> DataFrame: ...


# Values of _source_system. They are hashed into every surrogate key.
SHOP_SOURCE = "ecommerce_postgres"
GROCERY_SOURCE = "grocery_csv"

# Placeholders for a missing value and for a field that the source does not provide, respectively.
UNKNOWN = "Unknown"
NOT_APPLICABLE = "N/A"

# Accepted values for categorical columns. Source data may not conform.
ORDER_STATUSES = ("PENDING", "PROCESSING", "SHIPPED", "DELIVERED", "CANCELLED")
PAYMENT_METHODS = ("CREDIT_CARD", "PAYPAL", "BANK_TRANSFER", "COD")
PAYMENT_STATUSES = ("SUCCESS", "FAILED", "REFUNDED")
CARRIERS = ("FedEx", "UPS", "DHL", "USPS")
SHIPMENT_STATUSES = ("IN_TRANSIT", "DELIVERED")
RETURN_REASONS = ("DEFECTIVE", "WRONG_ITEM", "NOT_AS_EXPECTED", "CHANGED_MIND")
RETURN_STATUSES = ("PENDING", "APPROVED", "REJECTED")
LOYALTY_TIERS = ("Bronze", "Silver", "Gold", "Platinum")
EVAL_SETS = ("prior", "train", "test")
RFM_SEGMENTS = ("VIP", "Churned", "New", "Regular")

# Lowercase spelling variants of each loyalty tier found in the shop data.
TIER_SPELLINGS = {
    "Bronze": ("bronz", "bronze"),
    "Silver": ("silvr", "silver"),
    "Gold": ("gol", "gold"),
    "Platinum": ("plat", "platinum"),
}

# Inclusive date range of the reporting calendar.
CALENDAR_START = date(2020, 1, 1)
CALENDAR_END = date(2029, 12, 31)

# The watermark of an empty table, and the sentinel end timestamp of a current SCD Type 2 version.
DEFAULT_WATERMARK = datetime(2000, 1, 1)
END_OF_TIME = datetime(9999, 12, 31, 23, 59, 59)

# Default run timestamps for the predefined queries: the current run and the two preceding half-year closes.
LAST_YEAR = datetime(2025, 1, 1)
MID_YEAR = datetime(2025, 7, 1)
PRESENT = datetime(2026, 1, 1)
