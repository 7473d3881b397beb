"""Normalization of names and codes. Trimming removes only spaces; tabs and non-breaking spaces are preserved."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillhouse.domain import TIER_SPELLINGS, UNKNOWN


def coalesce_unknown(text: Column | str) -> Column:
    return F.coalesce(text, F.lit(UNKNOWN))


def display_name(text: Column | str) -> Column:
    """Trim surrounding spaces and replace null with 'Unknown'. Empty strings stay empty."""
    return coalesce_unknown(F.trim(text))


def ascii_lower(text: Column | str) -> Column:
    """Lowercase only A-Z, so that non-ASCII letters never map to ASCII ones."""
    return F.translate(text, ascii_uppercase, ascii_lowercase)


def loyalty_tier(text: Column | str) -> Column:
    """Map known tier spellings to their canonical names. Other text passes through for quality checks to report."""
    lowercased = ascii_lower(text)
    matches = [
        F.when(lowercased.isin(*spellings), tier)
        for tier, spellings in TIER_SPELLINGS.items()
    ]
    return F.coalesce(*matches, text, F.lit(UNKNOWN))
