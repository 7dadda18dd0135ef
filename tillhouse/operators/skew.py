"""Detect hot keys, which have too many rows for one task.

Detection only affects performance. Every operator returns the same rows regardless of which keys
it treats as hot.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Session config key and default for the row count at which a key is considered hot.
HOT_KEY_SETTING = "spark.tillhouse.hotKeyRows"
HOT_KEY_ROWS = 20_000

# Expected sample count for a key at the threshold. This gives a sampling error of about 10%.
_SAMPLES_PER_HOT_KEY = 100


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate, which tends to be high. Does not run a job."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def is_broadcastable(df: DataFrame) -> bool:
    """Return whether Spark would auto-broadcast ``df``, using the same estimate and threshold."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return estimate_size_bytes(df) <= threshold


def detect_hot_keys(
    df: DataFrame, keys: Sequence[Sequence[str]], most: int
) -> list[Column | None]:
    """Return a predicate matching the hot values of each set of key columns, or None if it has none.

    Counts a sample in one pass over the key columns. Only the hashes of the most frequent values
    are collected, ``most`` per key on average; any other value has under ``1 / most`` of the rows.
    """
    if not keys or is_broadcastable(df):
        return [None] * len(keys)
    threshold = int(df.sparkSession.conf.get(HOT_KEY_SETTING, str(HOT_KEY_ROWS)))
    fraction = min(1.0, _SAMPLES_PER_HOT_KEY / threshold)
    hash_exprs = [
        f"xxhash64({', '.join(f'`{name}`' for name in columns)})" for columns in keys
    ]
    sample = df.sample(fraction, seed=0).select(
        F.posexplode(F.array(*map(F.expr, hash_exprs))).alias("key", "hash")
    )
    counts = (
        sample.groupBy("key", "hash")
        .count()
        .where(F.col("count") >= threshold * fraction)
    )
    hottest = counts.orderBy(F.desc("count")).take(most * len(keys))

    predicates = []
    for key_index, hash_expr in enumerate(hash_exprs):
        in_list = ", ".join(f"{row.hash}L" for row in hottest if row.key == key_index)
        predicates.append(F.expr(f"{hash_expr} IN ({in_list})") if in_list else None)
    return predicates
