"""Change detection between two snapshots of a table."""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def differing_columns(old: str, new: str, columns: Sequence[str]) -> Column:
    """Return the comma-separated names of fields that differ between two structs (null-safe)."""
    names = [
        F.when(~F.col(old)[name].eqNullSafe(F.col(new)[name]), name) for name in columns
    ]
    return F.concat_ws(",", *names)


def compare_states(
    old: DataFrame,
    new: DataFrame,
    key: str,
    columns: Sequence[str],
    only_new: str = "added",
    only_old: str = "removed",
) -> DataFrame:
    """Join two snapshots that each have one row per key, and classify the change for every key.

    The result has the key, its two rows as the structs ``old`` and ``new``, ``change_type``
    (``only_new``, ``only_old``, changed or unchanged) and, for changed rows, ``changed_columns``.
    """
    joined = old.select(key, F.struct(*old.drop(key).columns).alias("old")).join(
        new.select(key, F.struct(*new.drop(key).columns).alias("new")), key, "full"
    )
    changed_columns = differing_columns("old", "new", columns)
    change_type = (
        F.when(F.col("old").isNull(), only_new)
        .when(F.col("new").isNull(), only_old)
        .when(changed_columns != "", "changed")
        .otherwise("unchanged")
    )
    return joined.withColumn("change_type", change_type).withColumn(
        "changed_columns", F.when(F.col("change_type") == "changed", changed_columns)
    )


def label_counts(column: str, labels: Iterable[str]) -> dict[str, Column]:
    """Build aggregate expressions that count the rows with each label in ``column``."""
    return {label: F.count_if(F.col(column) == label) for label in labels}
