"""Row hashes for identifying re-sent records.

Change detection for dimensions compares columns directly instead, because different values can
concatenate to the same string.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def concat_fields(columns: Sequence[str], *, skip_nulls: bool = False) -> Column:
    """Concatenate columns with ``|``. Nulls become empty strings unless ``skip_nulls`` omits them."""
    fields = (
        columns if skip_nulls else [F.coalesce(name, F.lit("")) for name in columns]
    )
    return F.concat_ws("|", *fields)


def fingerprint(columns: Sequence[str], *, skip_nulls: bool = False) -> Column:
    """Return the SHA-256 hash of the concatenated columns as lowercase hex."""
    return F.sha2(concat_fields(columns, skip_nulls=skip_nulls), 256)


def rows_digest(columns: Sequence[str]) -> Column:
    """Return an order-independent aggregate checksum of a group's rows, including duplicates."""
    # xxhash64 skips nulls, so add null flags to detect a value shifting to an adjacent column.
    row_hash = F.xxhash64(*columns, *(F.col(name).isNull() for name in columns))
    return F.struct(
        F.count("*").alias("rows"), F.sum(row_hash.cast("decimal(20)")).alias("hashes")
    )
