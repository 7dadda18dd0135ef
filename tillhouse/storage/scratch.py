"""Intermediate results, kept in the shared folder named by ``spark.checkpoint.dir``."""

import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from functools import cache
from typing import Any
from uuid import uuid4

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from tillhouse.storage.files import TemporaryFolder
from tillhouse.storage.table import PARQUET_OPTIONS

_workspace: ContextVar[TemporaryFolder | None] = ContextVar("workspace", default=None)


def get_shared_folder(spark: SparkSession) -> str:
    """Return the shared checkpoint directory. Only local mode falls back to a temporary one."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    return _get_local_temp_folder()


@cache
def _get_local_temp_folder() -> str:
    return tempfile.mkdtemp(prefix="tillhouse-")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared directory."""
    return f"{get_shared_folder(spark)}/{prefix}-{uuid4().hex}"


@contextmanager
def workspace(spark: SparkSession) -> Iterator[None]:
    """Delete data materialized in a ``with`` block on block exit instead of application exit."""
    temp_dir = TemporaryFolder(spark, get_shared_folder(spark))
    token = _workspace.set(temp_dir)
    try:
        yield
    finally:
        _workspace.reset(token)
        temp_dir.discard()


def materialize(rows: DataFrame) -> DataFrame:
    """Compute a DataFrame once by writing it to the shared directory and reading it back.

    This truncates lineage, and the result survives executor loss. Parquet also provides column
    pruning and accurate size statistics, which Spark uses to choose a join strategy.
    """
    spark = rows.sparkSession
    temp_dir = _workspace.get() or TemporaryFolder(spark, get_shared_folder(spark))
    path = f"{temp_dir.path}/{uuid4().hex}"
    rows.write.options(**PARQUET_OPTIONS).parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def materialize_with_cleanup(
    spark: SparkSession, compute_fn: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of ``compute_fn`` and delete its intermediate results."""
    outer_context = copy_context()
    with workspace(spark):
        return outer_context.run(materialize, compute_fn())


def materialize_with_metrics(
    rows: DataFrame, *, keep: Column | None = None, **aggregates: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize the rows matching ``keep`` and compute metrics over all rows in the same pass."""
    observation = Observation()
    observed_df = rows.observe(
        observation, *(expr.alias(name) for name, expr in aggregates.items())
    )
    return (
        materialize(observed_df if keep is None else observed_df.where(keep)),
        observation.get,
    )
