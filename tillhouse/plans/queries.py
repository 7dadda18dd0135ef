"""Run cross-layer jobs on a folder of extracts, using a scratch lake."""

from collections.abc import Mapping
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession

from tillhouse.batch import Batch
from tillhouse.bronze.orders import load_orders
from tillhouse.gold.daily_summary import refresh_summary
from tillhouse.gold.dim_product import update_dim_product
from tillhouse.gold.fact_sales import (
    import_history,
    build_sales_facts,
    upsert_fact_sales,
)
from tillhouse.plans.inventory import load_inventory
from tillhouse.plans.nightly import (
    RunOptions,
    Sources,
    import_dimensions,
    run_nightly_pipeline,
)
from tillhouse.plans.replay import build_format_repairs, replay_rejected
from tillhouse.plans.rollback import roll_back_delivery
from tillhouse.plans.verification import (
    compute_control_totals,
    simulate_crash_recovery,
    sales_per_customer_version,
)
from tillhouse.session import run_concurrently
from tillhouse.silver.orders import build_silver_orders_job
from tillhouse.silver.products import get_latest_products
from tillhouse.sources.extracts import DEFAULT_RUN_DAY, empty_extract, extract, extracts
from tillhouse.storage.lake import Lake
from tillhouse.warehouse.layout import DAILY_SALES
from tillhouse.warehouse.targets import FolderWarehouse

_BATCH = Batch.nightly(DEFAULT_RUN_DAY)


def nightly_run(
    spark: SparkSession, data_dir: str, run_day: date = DEFAULT_RUN_DAY
) -> DataFrame:
    """Run the nightly pipeline and return the control totals of all tables."""
    lake = _lake_with_dimensions(spark, data_dir)
    run_nightly_pipeline(
        spark, lake.root, Sources.from_extracts(spark, data_dir), run_day
    )
    return compute_control_totals(lake, FolderWarehouse(lake))


def nightly_run_incremental(
    spark: SparkSession, data_dir: str, run_day: date = DEFAULT_RUN_DAY
) -> DataFrame:
    """Merge new orders into the order history and return the warehouse's daily summary."""
    lake = _lake_with_dimensions(spark, data_dir)
    import_history(lake, extract(spark, data_dir, "order_history"))
    sources = Sources.from_extracts(spark, data_dir)
    run_nightly_pipeline(
        spark, lake.root, sources, run_day, options=RunOptions(incremental=True)
    )
    return FolderWarehouse(lake).read(DAILY_SALES)


def nightly_run_restart(
    spark: SparkSession, data_dir: str, run_day: date = DEFAULT_RUN_DAY
) -> DataFrame:
    """Return sales per customer version after a run that is interrupted twice and resumed."""
    lake = _lake_with_dimensions(spark, data_dir)
    sources = Sources.from_extracts(spark, data_dir)
    simulate_crash_recovery(
        lambda listener: run_nightly_pipeline(
            spark, lake.root, sources, run_day, options=RunOptions(listener=listener)
        )
    )
    return sales_per_customer_version(lake.dim_customer.read(), lake.fact_sales.read())


def dead_letter_replay(
    spark: SparkSession, data_dir: str, repairs: Mapping[str, Column] | None = None
) -> DataFrame:
    """Replay rejected records and return the recovered orders with their effect on Silver."""
    lake = Lake.scratch(spark)
    _load_silver_orders(lake, data_dir)
    return replay_rejected(lake, repairs or build_format_repairs(), "replay")[0]


def delivery_rollback(
    spark: SparkSession, data_dir: str, ingestion_date: date = date(2024, 5, 21)
) -> DataFrame:
    """Roll back one day's deliveries and return the affected sales before and after rollback."""
    lake = Lake.scratch(spark)
    history = extract(spark, data_dir, "order_history")
    run_concurrently(
        spark,
        lambda: _load_silver_orders(lake, data_dir),
        lambda: import_history(lake, history),
    )
    # These sales need no dimension keys.
    empty_dims = (
        empty_extract(spark, name)
        for name in ("prior_dim_customer", "prior_dim_product")
    )
    sales = build_sales_facts(lake.silver_orders.read(), *empty_dims)
    run_concurrently(
        spark,
        lambda: upsert_fact_sales(lake, sales, _BATCH.id, versions=sales),
        lambda: refresh_summary(lake, history),
    )
    return roll_back_delivery(lake, ingestion_date, history)[0]


def fact_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return weekly stock per product and depot, valued at cost."""
    lake = Lake.scratch(spark)
    counts = extract(spark, data_dir, "stock_counts")
    prior_dim_product, catalog, categories = extracts(
        spark, data_dir, "prior_dim_product", "product_catalog", "product_categories"
    )
    lake.dim_product.replace(prior_dim_product)
    update_dim_product(lake, get_latest_products(catalog), categories)
    load_inventory(lake, counts, lake.dim_product.read(), _BATCH)
    return lake.fact_inventory.read()


def _load_silver_orders(lake: Lake, data_dir: str) -> None:
    load_orders(lake, extract(lake.spark, data_dir, "order_feed"))
    build_silver_orders_job(lake).rebuild(_BATCH.id)


def _lake_with_dimensions(spark: SparkSession, data_dir: str) -> Lake:
    lake = Lake.scratch(spark)
    import_dimensions(
        lake, *extracts(spark, data_dir, "prior_dim_customer", "prior_dim_product")
    )
    return lake
