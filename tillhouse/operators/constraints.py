"""Constraints that a table must meet before it is published."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_MAX_REPORTED_VALUES = 10


class ConstraintViolation(ValueError):
    """Raised when data violates a constraint that downstream stages rely on."""


def require_key(
    df: DataFrame, key: str, table: str, required_cols: Sequence[str] = ()
) -> None:
    """Raise if ``key`` has duplicates, or if it or any of ``required_cols`` contains nulls."""
    checks = {
        **{
            f"null {name}": F.count_if(F.col(name).isNull())
            for name in (key, *required_cols)
        },
        f"repeated {key}": F.count(key) - F.count_distinct(key),
    }
    counts = df.agg(*checks.values()).first()
    if violations := [
        f"{count} rows with a {check}" for check, count in zip(checks, counts) if count
    ]:
        raise ConstraintViolation(f"{table} has {' and '.join(violations)}")


def require_unique(df: DataFrame, column: str, table: str) -> None:
    """Raise if ``column`` has duplicate values, listing the first few in the error message."""
    duplicates = df.groupBy(column).count().where(F.col("count") > 1).orderBy(column)
    if samples := [
        f"{value!r} {count} times"
        for value, count in duplicates.take(_MAX_REPORTED_VALUES)
    ]:
        raise ConstraintViolation(
            f"{table} would hold the {column} {', '.join(samples)}"
        )
