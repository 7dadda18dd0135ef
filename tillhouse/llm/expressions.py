"""Building blocks for column expressions."""

import json
from collections.abc import Callable
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Using the same key type on both sides of a join lets Spark reuse existing partitioning by the key.
DOCUMENT_KEY_SCHEMA = "struct<doc_id: bigint, text_hash: bigint>"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once for all its uses in ``body``.

    Spark does not eliminate common subexpressions inside lambdas, and it inlines columns into
    pushed-down filters. Aggregating over an empty array is the cheapest way to bind a value.
    """
    return F.aggregate(F.array(), value, lambda acc, _: acc, lambda acc: body(acc))


def json_literal(value: Any, data_type: str) -> Column:
    """Build a large nested literal from a single JSON string, which Spark constant-folds."""
    return F.from_json(F.lit(json.dumps(value, separators=(",", ":"))), data_type)


def deterministic_uniform(*seeds: Column) -> Column:
    """Return a pseudorandom number in [0, 1) that depends only on the seeds."""
    return F.shiftrightunsigned(F.xxhash64(*seeds), 11) / float(1 << 53)


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a helper column name that does not collide with any column in ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def unpack_row(df: DataFrame, **fields: Column) -> DataFrame:
    """Expand the ``row`` struct into top-level columns, adding or replacing ``fields``.

    The caller's columns are packed into this struct to avoid name collisions with helper columns.
    """
    row = F.col("row")
    for name, value in fields.items():
        row = row.withField(name, value)
    return df.select(row.alias("row")).select("row.*")


def document_key() -> Column:
    """Build a null-safe join key that distinguishes rows with the same id but different texts."""
    return F.struct("doc_id", F.xxhash64("text")).cast(DOCUMENT_KEY_SCHEMA)
