"""Measure the shuffle write size of a Spark job."""

from collections.abc import Callable

from pyspark.sql import SparkSession


def measure_shuffle_bytes(spark: SparkSession, job: Callable[[], object]) -> int:
    """Run a job and return the number of shuffle bytes it wrote."""
    context = spark.sparkContext._jsc.sc()

    def get_total_shuffle_bytes() -> int:
        context.listenerBus().waitUntilEmpty()
        return context.statusStore().executorSummary("driver").totalShuffleWrite()

    bytes_before = get_total_shuffle_bytes()
    job()
    return get_total_shuffle_bytes() - bytes_before
