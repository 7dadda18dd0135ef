"""Skew-aware joins from a large DataFrame to lookup tables with few rows per key."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.skew import detect_hot_keys, is_broadcastable
from tillhouse.session import get_shuffle_partitions

# Maximum number of hot keys to salt. Milder skew is left to adaptive query execution.
MAX_SALTED_KEYS = 100

# Several salt values per task distribute a hot key's rows more evenly.
_SALTS_PER_TASK = 8

JoinKey = str | tuple[str, ...]


def lookup(
    df: DataFrame,
    tables: Mapping[JoinKey, DataFrame],
    salt_cols: Sequence[str],
    how: str = "left",
    *,
    sized_like: DataFrame | None = None,
) -> DataFrame:
    """Join ``df`` to each lookup table in ``tables``, a mapping from join key to table.

    Tables within the session's broadcast threshold are broadcast. Larger ones need a shuffle join,
    which would send all rows of a hot key (a reseller, guests' null ID, the unknown member) to one
    task. Hot keys are detected first, their rows are salted with a hash of ``salt_cols``, and only
    their lookup rows are replicated per salt. ``how`` must be inner or one of the left joins.

    If given, ``sized_like`` is used to detect hot keys instead. It should be cheaper to read than
    ``df`` and have at least as many rows per key.
    """
    joins = {
        (on,) if isinstance(on, str) else on: table for on, table in tables.items()
    }
    shuffle_keys = [key for key, table in joins.items() if not is_broadcastable(table)]
    sizing_df = df if sized_like is None else sized_like
    hot_predicates = dict(
        zip(shuffle_keys, detect_hot_keys(sizing_df, shuffle_keys, MAX_SALTED_KEYS))
    )
    for key, table in joins.items():
        if (is_hot := hot_predicates.get(key)) is None:
            df = df.join(table, list(key), how)
        else:
            df = _salted_join(df, table, key, is_hot, salt_cols, how)
    return df


def _salted_join(
    df: DataFrame,
    table: DataFrame,
    key: Sequence[str],
    is_hot: Column,
    salt_cols: Sequence[str],
    how: str,
) -> DataFrame:
    num_salts = F.when(
        is_hot, get_shuffle_partitions(df.sparkSession) * _SALTS_PER_TASK
    ).otherwise(1)
    salted = df.withColumn("_salt", F.pmod(F.hash(*salt_cols), num_salts))
    replicated = table.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return salted.join(replicated, [*key, "_salt"], how).drop("_salt")
