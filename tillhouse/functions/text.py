"""String normalization for order and customer fields."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Maps each canonical order status to its aliases.
STATUS_ALIASES = {
    "completed": ("complete", "done", "finished"),
    "shipped": ("ship", "in transit"),
}

# Valid marketing segments, and the default for customers without one.
SEGMENTS = ("Gold", "Silver", "Bronze", "New")
DEFAULT_SEGMENT = "New"

UNKNOWN = "Unknown"


def normalize_text(column: str) -> Column:
    """Trim surrounding spaces and convert to lowercase."""
    return F.lower(F.trim(column))


def proper_name(column: str) -> Column:
    """Trim surrounding spaces and convert to title case, with only spaces as word boundaries."""
    return F.initcap(F.trim(column))


def standard_status(column: str) -> Column:
    """Normalize the status and map aliases to canonical values; others and nulls pass through."""
    status = normalize_text(column)
    replacements = [
        F.when(status.isin(*aliases), canonical)
        for canonical, aliases in STATUS_ALIASES.items()
    ]
    return F.coalesce(*replacements, status)


def is_segment(column: str) -> Column:
    """Return whether the value exactly matches one of ``SEGMENTS``; false for null."""
    return F.col(column).isin(*SEGMENTS).eqNullSafe(True)


def standard_segment(column: str) -> Column:
    """Return the segment if it is valid, otherwise ``DEFAULT_SEGMENT``."""
    return F.when(is_segment(column), F.col(column)).otherwise(DEFAULT_SEGMENT)


def is_missing(column: str) -> Column:
    """Return whether the string is null or empty."""
    return F.coalesce(column, F.lit("")) == ""


def or_unknown(column: str) -> Column:
    """Replace nulls with ``UNKNOWN`` so that reports keep those rows as a separate group."""
    return F.coalesce(column, F.lit(UNKNOWN)).alias(column)
