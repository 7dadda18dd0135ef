"""Control totals for a loaded lake, and a crash simulation to verify that runs can resume."""

from collections.abc import Callable, Sequence
from contextlib import suppress
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.gold.keys import with_unknown_member
from tillhouse.session import run_concurrently
from tillhouse.storage.lake import Lake
from tillhouse.storage.table import Table, WriteListener
from tillhouse.warehouse.layout import DAILY_SALES, FACT_SALES
from tillhouse.warehouse.targets import Warehouse

# Worst-case failure points: customer history is published but its stage is not yet marked
# complete, and the fact table is written but not yet visible to readers.
FAILURE_POINTS = (("gold/dim_customer", "published"), ("gold/fact_sales", "written"))


class RunStopped(Exception):
    """Raised to abort a run at an injected failure point."""


def simulate_crash_recovery(
    run_pipeline: Callable[[WriteListener | None], object],
    failure_points: Sequence[tuple[str, str]] = FAILURE_POINTS,
) -> None:
    """Abort and restart the pipeline at each failure point in turn, then run it to completion."""
    for failure_point in failure_points:
        with suppress(RunStopped):
            run_pipeline(make_failure_listener(*failure_point))
            raise ValueError(f"the run finished without reaching {failure_point}")
    run_pipeline(None)


def make_failure_listener(table: str, event: str) -> WriteListener:
    """Return a listener that aborts the run on ``event`` (written or published) for ``table``."""

    def listener(observed_table: str, observed_event: str) -> None:
        if (observed_table, observed_event) == (table, event):
            raise RunStopped(f"stopped with {table} {event}")

    return listener


def compute_control_totals(lake: Lake, warehouse: Warehouse) -> DataFrame:
    """Return the row count and, where applicable, total net amount of each nightly output table."""
    tables = {
        "bronze_orders": lake.bronze_orders,
        "bronze_orders_rejected": lake.rejected_orders,
        "bronze_customers": lake.bronze_customers,
        "bronze_products": lake.bronze_products,
        "silver_orders": lake.silver_orders,
        "silver_customers": lake.silver_customers,
        "silver_products": lake.silver_products,
        "dim_customer": lake.dim_customer,
        "dim_product": lake.dim_product,
        "dim_date": lake.dim_date,
        "fact_sales": lake.fact_sales,
    }
    readers = {
        **{name: partial(_read_or_empty, table) for name, table in tables.items()},
        "warehouse_sales": partial(warehouse.read, FACT_SALES),
        "mv_daily_sales": partial(warehouse.read, DAILY_SALES),
    }
    dataframes = run_concurrently(lake.spark, *readers.values())
    return reduce(DataFrame.union, map(_totals, readers, dataframes))


def sales_per_customer_version(dim_customer: DataFrame, facts: DataFrame) -> DataFrame:
    """Aggregate sales per customer key to expose duplicate or missing versions and facts."""
    versions = dim_customer.select(
        "customer_key", "customer_id", "version", "is_current"
    )
    sales = facts.groupBy("customer_key").agg(
        F.count("*").alias("order_count"), F.sum("net_amount").alias("net_amount")
    )
    joined = with_unknown_member(versions, "customer_key").join(
        sales, "customer_key", "left"
    )
    return joined.withColumns(
        {name: F.zeroifnull(name) for name in ("order_count", "net_amount")}
    )


def _read_or_empty(table: Table) -> DataFrame:
    return table.read() if table.exists() else table.spark.range(0)


def _totals(name: str, rows: DataFrame) -> DataFrame:
    net_total = (
        F.zeroifnull(F.sum("net_amount"))
        if "net_amount" in rows.columns
        else F.lit(None)
    )
    return rows.agg(
        F.lit(name).alias("table_name"),
        F.count("*").alias("row_count"),
        net_total.cast("decimal(38,6)").alias("net_amount"),
    )
