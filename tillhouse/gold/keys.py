"""Helpers for surrogate key assignment and referential integrity checks."""

from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.lookup import lookup
from tillhouse.operators.skew import is_broadcastable
from tillhouse.storage.scratch import materialize

# Surrogate key for guests, and for customers and products with no matching dimension row.
UNKNOWN_KEY = -1


def get_max_key(dimension: DataFrame, key: str) -> int:
    """Return the highest surrogate key, or 0 if the dimension is empty."""
    return dimension.agg(F.coalesce(F.max(key), F.lit(0))).first()[0]


def with_unknown_member(dimension: DataFrame, key: str, **attributes: Any) -> DataFrame:
    """Add the unknown member row if it is missing. Unspecified attributes are null."""
    unknown_count = dimension.where(F.col(key) == UNKNOWN_KEY).agg(
        F.count("*").alias("rows")
    )
    values = [
        F.lit(value).alias(name)
        for name, value in {key: UNKNOWN_KEY, **attributes}.items()
    ]
    unknown_member = unknown_count.where(F.col("rows") == 0).select(*values)
    return dimension.unionByName(unknown_member, allowMissingColumns=True)


def with_key_checks(
    facts: DataFrame, dim_customer: DataFrame, dim_product: DataFrame
) -> DataFrame:
    """Add the ``customer_known`` and ``product_known`` referential integrity flags.

    A flag is true if the key exists in its dimension and is not ``UNKNOWN_KEY``. For a dimension
    too large to broadcast, only the distinct fact keys are anti-joined against it. Orphan keys are
    rare unless the dimension is badly corrupted, so this avoids shuffling the fact rows.
    """
    flag_lookups, flag_defaults = {}, {}
    for name, dimension in {"customer": dim_customer, "product": dim_product}.items():
        key, flag = f"{name}_key", f"{name}_known"
        valid_keys = dimension.select(key).where(F.col(key) != UNKNOWN_KEY)
        if is_broadcastable(valid_keys):
            flag_lookups[key], flag_defaults[flag] = (
                valid_keys.withColumn(flag, F.lit(True)),
                False,
            )
        else:
            orphan_keys = materialize(
                facts.select(key).distinct().join(valid_keys, key, "left_anti")
            )
            flag_lookups[key], flag_defaults[flag] = (
                orphan_keys.withColumn(flag, F.lit(False)),
                True,
            )
    return lookup(facts, flag_lookups, ["order_id"]).fillna(flag_defaults)
