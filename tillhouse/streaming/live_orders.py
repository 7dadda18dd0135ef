"""Downstream tasks for the order stream."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.hashing import concat_fields
from tillhouse.functions.money import summed
from tillhouse.gold.dim_customer import get_current_versions
from tillhouse.gold.keys import UNKNOWN_KEY
from tillhouse.operators.best import greatest_per_key
from tillhouse.operators.lookup import lookup
from tillhouse.silver.orders import build_silver_orders_job, clean_orders
from tillhouse.sources.schemas import ORDER_FIELDS
from tillhouse.storage.lake import (
    ORDER_DAY_PARTITION_COLUMNS,
    ORDER_MONTH_PARTITION_COLUMNS,
    Lake,
)
from tillhouse.storage.progress import get_pending_changes

VERSION_COLUMNS = (
    "_row_hash",
    "order_id",
    "date_key",
    "customer_key",
    "segment",
    "product_key",
    "category_l1",
    "status",
    "net_amount",
)


def update_silver(lake: Lake) -> None:
    """Upsert the new Bronze orders into Silver."""
    build_silver_orders_job(lake).catch_up(
        f"stream-{lake.bronze_orders.snapshot().version}"
    )


def publish_live_sales(lake: Lake) -> None:
    """Update the totals by day and status, adding new Silver orders and subtracting removed ones.

    A corrected order is therefore retracted from its previous day and status, even across months.
    """
    pending = get_pending_changes(lake.silver_orders, lake.live_sales)
    if not pending:
        return
    sign = F.col("sign").cast("bigint")
    sales_df = pending.signed_rows().select(
        *ORDER_MONTH_PARTITION_COLUMNS,
        F.col("order_date_key").alias("date_key"),
        F.coalesce("status", F.lit("unknown")).alias("status"),
        sign.alias("order_count"),
        (sign * F.col("quantity")).alias("units"),
        F.when(sign > 0, F.col("net_amount"))
        .otherwise(-F.col("net_amount"))
        .alias("net_amount"),
    )
    months = {
        partition[: len(ORDER_MONTH_PARTITION_COLUMNS)]
        for partition in pending.changed_partitions()
    }
    snapshot = lake.live_sales.snapshot().only(months)
    if snapshot.folders:
        sales_df = sales_df.unionByName(snapshot.read())
    totals_df = sales_df.groupBy(*ORDER_DAY_PARTITION_COLUMNS, "status").agg(
        *summed("order_count", "units", "net_amount")
    )
    lake.live_sales.replace(
        totals_df.where(F.col("order_count") > 0), pending.notes, months
    )


def publish_order_versions(
    lake: Lake,
    dim_customer: DataFrame | None = None,
    dim_product: DataFrame | None = None,
) -> None:
    """Append new order versions, enriched with customer and product attributes.

    The dimensions default to those in the lake. Duplicates are detected however far apart they
    arrive, by reading the stored hashes for only the months that the new rows belong to.
    """
    pending = get_pending_changes(lake.bronze_orders, lake.order_versions)
    if not pending:
        return
    table = lake.order_versions
    snapshot = table.snapshot()
    incoming_df = clean_orders(
        pending.added.read().withColumn("version_month", _version_month())
    )
    versions_df = greatest_per_key(incoming_df, ["_row_hash"], ["_ingested_at"])
    if snapshot.folders:
        pruned_snapshot = snapshot.only(table.partitions_of(incoming_df))
        versions_df = versions_df.join(pruned_snapshot.read(), "_row_hash", "left_anti")

    customers_df = get_current_versions(
        lake.dim_customer.read() if dim_customer is None else dim_customer
    )
    products_df = lake.dim_product.read() if dim_product is None else dim_product
    dimensions = {
        "customer_id": customers_df.select("customer_id", "customer_key", "segment"),
        "product_id": products_df.select("product_id", "product_key", "category_l1"),
    }
    enriched_df = (
        lookup(versions_df, dimensions, ["_row_hash"], sized_like=incoming_df)
        .fillna(UNKNOWN_KEY, ["customer_key", "product_key"])
        .withColumnRenamed("order_date_key", "date_key")
    )
    table.publish(
        enriched_df.select(*VERSION_COLUMNS, "version_month"), snapshot, pending.notes
    )


def _version_month() -> Column:
    """Extract the order month from the hash input, so equal hashes always get the same month."""
    return F.regexp_extract(
        concat_fields(ORDER_FIELDS), r"\|([0-9]{4}-[0-9]{2})-[0-9]{2} ", 1
    )


# All downstream tasks, in dependency order.
DOWNSTREAM_TASKS = (update_silver, publish_live_sales, publish_order_versions)
