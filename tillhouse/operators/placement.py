"""Repartition rows for a partitioned write."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.skew import is_broadcastable

# Skip the shuffle if that writes at most this many times as many files as perfectly sorted input.
_MAX_FILE_FACTOR = 3


def repartition_for_write(
    df: DataFrame, partition_col: Column, source: DataFrame | None = None
) -> DataFrame:
    """Distribute rows so that a partitioned write uses all cores and produces few files.

    Sources are usually already ordered by date, in which case nothing is shuffled. Checking this
    costs an extra scan of the partition column, either from ``df`` or from the ``source`` it was
    derived from without a shuffle.
    """
    source = df if source is None else source
    if not is_broadcastable(source) and _is_clustered_by_partition(
        source, partition_col
    ):
        return df
    return rebalance_by_partition(df, partition_col)


def rebalance_by_partition(df: DataFrame, partition_col: Column) -> DataFrame:
    """Shuffle rows so that each output partition goes to one task, or to several if it is large."""
    with_partition = df.withColumn("_partition", partition_col)
    return with_partition.hint("rebalance", "_partition").drop("_partition")


def _is_clustered_by_partition(df: DataFrame, partition_col: Column) -> bool:
    task_partitions = df.select(
        F.spark_partition_id().alias("task"), partition_col.alias("value")
    ).distinct()
    num_files, num_tasks, num_partitions = task_partitions.agg(
        F.count("*"), F.approx_count_distinct("task"), F.approx_count_distinct("value")
    ).first()
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return num_tasks > num_cores / 2 and num_files <= _MAX_FILE_FACTOR * (
        num_tasks + num_partitions
    )
