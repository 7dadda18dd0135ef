"""Spark session setup and concurrent execution of independent jobs within a session."""

from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

# Default settings for sessions created by this library.
SETTINGS = {
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # A nightly run compiles hundreds of stages, and streams reuse theirs in every micro-batch.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}

# Performance settings applied to any session unless already set. They do not affect results.
TUNING = {
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # A small dataset can span many table partitions, where file creation dominates write time.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "64k",
    # Scheduling one task per partition directory costs more than the listing itself.
    "spark.sql.sources.parallelPartitionDiscovery.parallelism": "32",
}

_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def build_session(
    app_name: str = "tillhouse", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. Master, memory and credentials are left to ``spark-submit``."""
    options = {**SETTINGS, **(settings or {})}
    return configure_session(
        SparkSession.builder.appName(app_name).config(map=options).getOrCreate()
    )


def local_mode_settings(cores: int) -> dict[str, str]:
    """Return settings for running Spark in local mode on the local filesystem."""
    return {
        "spark.master": f"local[{cores}]",
        "spark.sql.shuffle.partitions": str(cores),
        # Listing local directories on the driver is faster than launching a listing job.
        "spark.sql.sources.parallelPartitionDiscovery.threshold": "10000",
        "spark.ui.showConsoleProgress": "false",
    }


def configure_session(spark: SparkSession) -> SparkSession:
    """Apply tuning defaults and set the session time zone to UTC.

    All sources use UTC, so this keeps derived dates aligned with the shop's business dates.
    """
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    for key, value in TUNING.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


@contextmanager
def freeing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Clean up shuffle files as soon as each action in the ``with`` block completes.

    Otherwise they remain until garbage collection and accumulate across materialized steps.
    """
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP)
    spark.conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP, previous_value)


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def run_concurrently(spark: SparkSession, *steps: Callable[[], Any]) -> list[Any]:
    """Run independent steps concurrently and return their results in order.

    Exceptions are raised only after all steps finish, so no writes continue in the background.
    """
    with ThreadPoolExecutor(max_workers=max(len(steps), 1)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(step))
            for step in steps
        ]
    return [future.result() for future in futures]
