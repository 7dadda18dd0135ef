"""Queries that run a Bronze job on a folder of extracts in a scratch lake and return its output."""

from collections.abc import Collection
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tillhouse.batch import Batch
from tillhouse.bronze import customers, orders, products
from tillhouse.bronze.landing import Deliveries, RowTransform
from tillhouse.sources.extracts import DEFAULT_RUN_DAY, extract, extract_path
from tillhouse.sources.order_files import restore_order_files
from tillhouse.storage.lake import Lake
from tillhouse.storage.scratch import materialize
from tillhouse.storage.table import Table


def ingest_orders(
    spark: SparkSession, data_dir: str, execution_date: date | None = None
) -> DataFrame:
    """Load the order feed, quarantining invalid records, and return Bronze orders."""
    lake = Lake.scratch(spark)
    orders.load_order_extract(
        lake, extract_path(data_dir, "order_feed"), execution_date
    )
    return lake.bronze_orders.read()


def rejected_orders(
    spark: SparkSession, data_dir: str, waive: Collection[str] = ()
) -> DataFrame:
    """Return the order feed's dead-letter table: each invalid record and its first failed rule."""
    deliveries = orders.order_deliveries(extract(spark, data_dir, "order_feed"))
    select_invalid = partial(orders.invalid_orders, waive=waive)
    return _load_dead_letters(
        Lake.scratch(spark).rejected_orders, deliveries, select_invalid
    )


def ingest_order_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restore the archived CSV exports as files, load them and return Bronze orders."""
    lake = Lake.scratch(spark)
    archive_df = extract(spark, data_dir, "order_csv")
    orders.load_orders(
        lake, restore_order_files(archive_df, lake.path("landing/orders"))
    )
    return lake.bronze_orders.read()


def corrupt_order_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the CSV dead-letter table: the raw text of records without exactly nine fields."""
    lake = Lake.scratch(spark)
    archive_df = extract(spark, data_dir, "order_csv")
    records = materialize(restore_order_files(archive_df, lake.path("landing/orders")))
    deliveries = orders.order_deliveries(records)
    return _load_dead_letters(lake.corrupt_orders, deliveries, orders.corrupt_orders)


def ingest_customers(
    spark: SparkSession, data_dir: str, run_day: date = DEFAULT_RUN_DAY
) -> DataFrame:
    """Load the CRM records and return Bronze customers."""
    lake = Lake.scratch(spark)
    records = extract(spark, data_dir, "crm_customers")
    customers.load_customers(lake, records, Batch.nightly(run_day))
    return lake.bronze_customers.read().drop(*customers.PAGE_COLUMNS)


def ingest_customer_pages(
    spark: SparkSession, data_dir: str, run_day: date = DEFAULT_RUN_DAY
) -> DataFrame:
    """Load the CRM JSON responses and return Bronze customers with each record's page position."""
    lake = Lake.scratch(spark)
    pages_df = extract(spark, data_dir, "crm_pages")
    customers.load_customer_pages(lake, pages_df, Batch.nightly(run_day))
    return lake.bronze_customers.read().drop("_ingestion_date")


def rejected_customer_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the CRM API's dead-letter table: responses that must be fetched again."""
    deliveries = customers.page_deliveries(extract(spark, data_dir, "crm_pages"))
    return _load_dead_letters(
        Lake.scratch(spark).rejected_pages, deliveries, customers.broken_pages
    )


def ingest_products(
    spark: SparkSession, data_dir: str, run_day: date = DEFAULT_RUN_DAY
) -> DataFrame:
    """Run a full refresh from the catalog and return Bronze products."""
    lake = Lake.scratch(spark)
    catalog_df = products.read_catalog(spark, extract_path(data_dir, "product_catalog"))
    products.load_products(lake, catalog_df, Batch.nightly(run_day))
    return lake.bronze_products.read()


def _load_dead_letters(
    table: Table, deliveries: Deliveries, transform: RowTransform
) -> DataFrame:
    rows_written = deliveries.quarantine(table, transform)
    df = table.read() if rows_written else transform(deliveries.records).limit(0)
    return df.drop("_ingestion_date")
