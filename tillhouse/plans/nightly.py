"""Nightly pipeline, from the three source systems to the warehouse's daily summary."""

from collections.abc import Callable
from dataclasses import dataclass
from datetime import date
from functools import partial
from typing import NamedTuple, Self
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession

from tillhouse.batch import Batch, Report, report
from tillhouse.bronze.customers import load_customer_pages, load_customers
from tillhouse.bronze.orders import load_orders
from tillhouse.bronze.products import load_products
from tillhouse.gold.dim_customer import HistoryPolicy, update_dim_customer
from tillhouse.gold.dim_date import build_dim_date
from tillhouse.gold.dim_product import update_dim_product
from tillhouse.gold.fact_sales import catch_up_fact_sales, rebuild_fact_sales
from tillhouse.gold.rekey import rekey_late_arriving_members
from tillhouse.quality.gates import enforce_order_gate
from tillhouse.session import run_concurrently
from tillhouse.silver.customers import build_silver_customers_job
from tillhouse.silver.orders import build_silver_orders_job
from tillhouse.silver.products import rebuild_products
from tillhouse.silver.refinery import Refinery
from tillhouse.sources.crm_pages import read_page_files
from tillhouse.sources.extracts import extract
from tillhouse.sources.order_files import read_order_files
from tillhouse.storage.files import Journal
from tillhouse.storage.lake import Lake
from tillhouse.storage.lock import exclusive_run
from tillhouse.storage.scratch import workspace
from tillhouse.storage.table import WriteListener
from tillhouse.warehouse.export import refresh_stale_daily_sales, export_gold
from tillhouse.warehouse.targets import FolderWarehouse, Warehouse

Stage = Callable[[], Report]


class Sources(NamedTuple):
    """Input data from the source systems. May include deliveries that were already ingested.

    Orders may have been read from CSV files, and customers may still be unparsed JSON pages.
    """

    orders: DataFrame
    customers: DataFrame
    catalog: DataFrame
    categories: DataFrame

    @classmethod
    def from_extracts(
        cls,
        spark: SparkSession,
        folder: str,
        order_files: str | None = None,
        page_files: str | None = None,
        single_line: bool = False,
    ) -> Self:
        """Read each source from its Parquet extract, or from its landing folder if one is given."""
        read_extract = partial(extract, spark, folder)
        read_orders = partial(read_order_files, spark, single_line=single_line)
        return cls(
            read_orders(order_files) if order_files else read_extract("order_feed"),
            (
                read_page_files(spark, page_files)
                if page_files
                else read_extract("crm_customers")
            ),
            read_extract("product_catalog"),
            read_extract("product_categories"),
        )


@dataclass(frozen=True)
class RunOptions:
    """Configuration for a pipeline run.

    Attributes:
        warehouse: export target for Gold; defaults to table folders in the lake.
        incremental: load only new data into Silver, the fact table and the warehouse.
        as_of: join orders to the customer version as of the order date instead of the current one.
        history: history tracking policy for the customer dimension.
        take_over: run even if a killed process left a stale lock on the lake.
        listener: notified of every table write and publish.
    """

    warehouse: Warehouse | None = None
    incremental: bool = False
    as_of: bool = False
    history: HistoryPolicy = HistoryPolicy()
    take_over: bool = False
    listener: WriteListener | None = None


def import_dimensions(
    lake: Lake, dim_customer: DataFrame, dim_product: DataFrame
) -> Report:
    """Seed a new lake with dimensions from a legacy system, preserving their surrogate keys.

    Existing dimensions are never overwritten, so a failed import is safe to retry.
    """
    dimensions = {lake.dim_customer: dim_customer, lake.dim_product: dim_product}
    writes = {
        table.name: partial(table.replace, df)
        for table, df in dimensions.items()
        if not table.exists()
    }
    if not writes:
        raise FileExistsError(
            f"{lake.root} has dimensions already, whose history would be lost"
        )
    counts = run_concurrently(lake.spark, *writes.values())
    return report("adopted dimensions", **dict(zip(writes, counts)))


def run_nightly_pipeline(
    spark: SparkSession,
    lake_root: str,
    sources: Sources,
    run_day: date,
    batch_id: str | None = None,
    options: RunOptions = RunOptions(),
) -> dict[str, Report]:
    """Run all stages and return the status and metrics of each.

    A stage failure aborts the run. Rerunning with the same day and batch ID skips completed stages.
    An interrupted stage is simply run again: tables are published atomically, and stages are
    idempotent.
    """
    lake = Lake(spark, lake_root, options.listener)
    batch = Batch.nightly(run_day, batch_id)
    reports: dict[str, Report] = {}
    with exclusive_run(lake, batch.id, take_over=options.take_over):
        for step in _build_steps(lake, sources, batch, options):
            stages = [
                partial(_run_stage_once, lake, batch, name, stage)
                for name, stage in step.items()
            ]
            reports.update(zip(step, run_concurrently(spark, *stages)))
    return reports


def _build_steps(
    lake: Lake, sources: Sources, batch: Batch, options: RunOptions
) -> list[dict[str, Stage]]:
    """Group the named stages into ordered steps. Stages within a step are independent."""
    warehouse = options.warehouse or FolderWarehouse(lake)
    run_silver = Refinery.catch_up if options.incremental else Refinery.rebuild
    build_fact = catch_up_fact_sales if options.incremental else rebuild_fact_sales
    export = partial(export_gold, incremental=options.incremental)
    load_crm = (
        load_customer_pages
        if "payload" in sources.customers.columns
        else load_customers
    )
    return [
        {
            "bronze_orders": lambda: load_orders(lake, sources.orders),
            "bronze_customers": lambda: load_crm(lake, sources.customers, batch),
            "bronze_products": lambda: load_products(lake, sources.catalog, batch),
        },
        {"bronze_gate": lambda: enforce_order_gate(lake.bronze_orders.read())},
        {
            "silver_orders": lambda: run_silver(
                build_silver_orders_job(lake), batch.id
            ),
            "silver_customers": lambda: run_silver(
                build_silver_customers_job(lake), batch.id
            ),
            "silver_products": lambda: rebuild_products(lake, batch.id),
        },
        {
            "dim_customer": lambda: update_dim_customer(
                lake, lake.silver_customers.read(), batch.day, options.history
            ),
            "dim_product": lambda: update_dim_product(
                lake, lake.silver_products.read(), sources.categories
            ),
            "dim_date": lambda: build_dim_date(lake),
        },
        {"fact_sales": lambda: build_fact(lake, batch.id, as_of=options.as_of)},
        {"late_members": lambda: _resolve_late_arriving_keys(lake, options)},
        {"warehouse_export": lambda: export(lake, warehouse, batch.id)},
        {"daily_summary": lambda: refresh_stale_daily_sales(lake, warehouse)},
    ]


def _resolve_late_arriving_keys(lake: Lake, options: RunOptions) -> Report:
    """Rekey facts for late-arriving members. Facts fully rebuilt in this run are already keyed."""
    if options.incremental or lake.fact_sales.snapshot().notes.get("has_history"):
        return rekey_late_arriving_members(lake, as_of=options.as_of)
    return report("late members", keyed=0)


def _run_stage_once(lake: Lake, batch: Batch, name: str, stage: Stage) -> Report:
    checkpoint = Journal(
        lake.spark, lake.path(f"_runs/{batch.day}/{quote(batch.id, safe='')}/{name}")
    )
    if checkpoint.last_number():
        return {"status": "done before", **checkpoint.read(1)}
    try:
        with workspace(lake.spark):
            metrics = stage()
    except Exception as error:
        error.add_note(f"stage {name} of batch {batch.id} failed")
        raise
    checkpoint.write(1, metrics)
    return {"status": "done", **metrics}
