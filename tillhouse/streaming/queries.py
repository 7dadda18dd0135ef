"""Queries that stream an extract into a scratch lake and return the resulting table."""

from functools import partial
from math import ceil

from pyspark.sql import DataFrame, SparkSession

from tillhouse.quality.order_feed import landing_outcomes
from tillhouse.silver import orders
from tillhouse.sources.extracts import extract, extract_path, extracts
from tillhouse.storage.lake import ORDER_MONTH_PARTITION_COLUMNS, Lake
from tillhouse.streaming.feeds import CUSTOMERS_FEED, EVENTS_FEED, ORDERS_FEED, Feed
from tillhouse.streaming.ingest import (
    FILES_PER_BATCH,
    DownstreamTask,
    await_termination,
    start_stream,
)
from tillhouse.streaming.live_customers import (
    read_customer_history,
    update_customer_history,
)
from tillhouse.streaming.live_orders import (
    VERSION_COLUMNS,
    publish_live_sales,
    publish_order_versions,
    update_silver,
)
from tillhouse.streaming.live_site import publish_site_activity


def stream_order_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream orders with a restart halfway, and summarise the ingested rows by day and outcome."""
    lake = Lake.scratch(spark)
    landing_path = extract_path(data_dir, ORDERS_FEED.layout)
    half_file_count = ceil(
        len(extract(spark, data_dir, ORDERS_FEED.layout).inputFiles()) / 2
    )
    batch_size = min(max(half_file_count, 1), FILES_PER_BATCH)
    start = partial(
        start_stream,
        lake,
        ORDERS_FEED,
        landing=landing_path,
        files_per_batch=batch_size,
    )
    await_termination(start(pause_before=1))
    await_termination(start())
    rejected_df = lake.rejected_orders.read() if lake.rejected_orders.exists() else None
    return landing_outcomes(lake.bronze_orders.read(), rejected_df)


def stream_silver_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the Silver orders built by the stream, which do not depend on delivery order."""
    lake = _run_stream_ingest(spark, data_dir, ORDERS_FEED, update_silver)
    return lake.silver_orders.read().select(*orders.COLUMNS)


def stream_daily_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return live sales totals by day and status, with corrections replacing the original orders."""
    lake = _run_stream_ingest(
        spark, data_dir, ORDERS_FEED, update_silver, publish_live_sales
    )
    return lake.live_sales.read().drop(*ORDER_MONTH_PARTITION_COLUMNS)


def stream_order_enrichment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return distinct order versions enriched from the stored customer and product dimensions."""
    customers_df, products_df = extracts(
        spark, data_dir, "prior_dim_customer", "prior_dim_product"
    )
    enrich = partial(
        publish_order_versions, dim_customer=customers_df, dim_product=products_df
    )
    return (
        _run_stream_ingest(spark, data_dir, ORDERS_FEED, enrich)
        .order_versions.read()
        .select(*VERSION_COLUMNS)
    )


def stream_customer_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return customer versions by event time, accounting for late-arriving records."""
    return read_customer_history(
        _run_stream_ingest(spark, data_dir, CUSTOMERS_FEED, update_customer_history)
    )


def stream_site_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly counts of website events and visitors."""
    return _run_stream_ingest(
        spark, data_dir, EVENTS_FEED, publish_site_activity
    ).site_activity.read()


def _run_stream_ingest(
    spark: SparkSession, data_dir: str, feed: Feed, *tasks: DownstreamTask
) -> Lake:
    lake = Lake.scratch(spark)
    landing_path = extract_path(data_dir, feed.layout)
    start_stream(lake, feed, tasks, landing=landing_path).awaitTermination()
    return lake
