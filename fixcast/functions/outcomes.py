"""Predicates on a report's status and resolution. All string comparisons are exact."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import expr

# Statuses that count as closed, and the two resolutions with special handling in the analysis.
CLOSED_STATUSES = ("RESOLVED", "CLOSED", "VERIFIED")
DUPLICATE = "DUPLICATE"
FIXED = "FIXED"


def is_closed() -> Column:
    return expr(f"current_status IN {CLOSED_STATUSES}")


def is_open() -> Column:
    """Match reports that are not closed, including those with a null status."""
    return expr("current_status IS NULL") | ~is_closed()


def is_closed_non_duplicate() -> Column:
    """Match closed reports with a non-duplicate resolution. A duplicate's outcome depends on another bug."""
    return is_closed() & expr(f"current_resolution != '{DUPLICATE}'")


def is_fixed(resolution_col: str = "outcome") -> Column:
    return expr(f"{resolution_col} = '{FIXED}'")
