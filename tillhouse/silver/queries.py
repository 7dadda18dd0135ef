"""Run a Silver job on a directory of extracts in a scratch lake and return its output table."""

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillhouse.batch import Batch
from tillhouse.bronze.customers import load_customers
from tillhouse.bronze.orders import order_deliveries, valid_orders
from tillhouse.bronze.products import load_products
from tillhouse.silver import customers, legacy, orders, products
from tillhouse.silver.refinery import RUN_COLUMNS, Refinery
from tillhouse.sources.extracts import DEFAULT_RUN_DAY, extract, extracts
from tillhouse.storage.lake import Lake

_BATCH = Batch.nightly(DEFAULT_RUN_DAY)

# Ingestion dates at which the second and third incremental runs start.
RUN_BOUNDARIES = (date(2024, 6, 1), date(2024, 7, 1))


def silver_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return Silver orders after a full refresh from Bronze."""
    lake = _lake_with_orders(spark, data_dir)
    orders.build_silver_orders_job(lake).rebuild(_BATCH.id)
    return lake.silver_orders.read().select(*orders.COLUMNS)


def silver_orders_incremental(
    spark: SparkSession, data_dir: str, boundaries: Sequence[date] = RUN_BOUNDARIES
) -> DataFrame:
    """Return incrementally upserted Silver orders, with each row's first and last run."""
    job = orders.build_silver_orders_job(_lake_with_orders(spark, data_dir))
    return _run_incremental_loads(job, boundaries).select(*orders.COLUMNS, *RUN_COLUMNS)


def silver_orders_for_day(
    spark: SparkSession, data_dir: str, processing_date: date = date(2024, 3, 13)
) -> DataFrame:
    """Reprocess one nightly load in isolation and return its Silver rows for inspection."""
    table = orders.reprocess_day(
        _lake_with_orders(spark, data_dir), processing_date, _BATCH.id
    )
    return table.read().select(*orders.COLUMNS)


def silver_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return Silver customers after a full refresh from Bronze."""
    lake = _lake_with_customers(spark, data_dir)
    customers.build_silver_customers_job(lake).rebuild(_BATCH.id)
    return lake.silver_customers.read().select(*customers.COLUMNS)


def silver_customers_incremental(
    spark: SparkSession, data_dir: str, boundaries: Sequence[date] = RUN_BOUNDARIES
) -> DataFrame:
    """Return incrementally upserted Silver customers, with each row's first and last run."""
    job = customers.build_silver_customers_job(_lake_with_customers(spark, data_dir))
    return _run_incremental_loads(job, boundaries).select(
        *customers.COLUMNS, *RUN_COLUMNS
    )


def silver_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return Silver products after a full refresh from the product catalog."""
    lake = Lake.scratch(spark)
    load_products(lake, extract(spark, data_dir, "product_catalog"), _BATCH)
    products.rebuild_products(lake, _BATCH.id)
    return lake.silver_products.read().select(*products.COLUMNS)


def legacy_orders_backfill(
    spark: SparkSession,
    data_dir: str,
    column_mapping: Mapping[str, str] = legacy.LEGACY_COLUMN_MAPPING,
) -> DataFrame:
    """Return the order history, backfilled with orders found only in the legacy system.

    ``column_mapping`` maps legacy column names to current ones.
    """
    lake = Lake.scratch(spark)
    history_df, legacy_df = extracts(spark, data_dir, "order_history", "legacy_orders")
    legacy.backfill_orders(lake, history_df, legacy_df, column_mapping)
    return lake.all_orders.read().select(*legacy.COLUMNS)


def _lake_with_orders(spark: SparkSession, data_dir: str) -> Lake:
    lake = Lake.scratch(spark)
    order_deliveries(extract(spark, data_dir, "order_feed")).land(
        lake.bronze_orders, valid_orders
    )
    return lake


def _lake_with_customers(spark: SparkSession, data_dir: str) -> Lake:
    lake = Lake.scratch(spark)
    load_customers(lake, extract(spark, data_dir, "crm_customers"), _BATCH)
    return lake


def _run_incremental_loads(job: Refinery, boundaries: Sequence[date]) -> DataFrame:
    for cutoff in (*boundaries, None):
        job.catch_up(_BATCH.id, cutoff)
    return job.silver.read()
