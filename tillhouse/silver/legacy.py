"""Backfill orders from the legacy (pre-2022) system, whose exports use different column names."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.batch import Report, report
from tillhouse.bronze.landing import Deliveries
from tillhouse.bronze.orders import invalid_orders
from tillhouse.functions.dates import order_month_columns
from tillhouse.operators.upsert import insert_missing_rows
from tillhouse.session import run_concurrently
from tillhouse.silver.orders import orders_from_feed
from tillhouse.sources.schemas import ORDER_FIELDS
from tillhouse.storage.lake import Lake
from tillhouse.storage.scratch import materialize

# Maps legacy column names to current ones.
LEGACY_COLUMN_MAPPING = {
    "order_no": "order_id",
    "cust_no": "customer_id",
    "placed_at": "order_date",
    "sku": "product_id",
    "qty": "quantity",
    "price_each": "unit_price",
    "rebate": "discount_pct",
    "ship_to": "shipping_address",
    "exported_at": "delivered_at",
}

COLUMNS = (
    "order_id",
    "customer_id",
    "product_id",
    "order_date",
    "quantity",
    "unit_price",
    "discount_pct",
    "shipping_address",
    "status",
    "delivered_at",
    "origin",
)


def as_order_records(
    exports: DataFrame, column_mapping: Mapping[str, str] = LEGACY_COLUMN_MAPPING
) -> DataFrame:
    """Map another system's exports to the raw order schema, filling missing columns with null."""
    return _add_missing_string_columns(
        exports.withColumnsRenamed(dict(column_mapping)), *ORDER_FIELDS, "file_name"
    )


def backfill_orders(
    lake: Lake,
    history: DataFrame,
    exports: DataFrame,
    column_mapping: Mapping[str, str] = LEGACY_COLUMN_MAPPING,
) -> Report:
    """Insert historical orders, then legacy orders, into the ``all_orders`` table.

    Existing orders are never overwritten, so the job can safely be rerun, or run once for each
    version of the legacy schema.
    """
    records = as_order_records(exports, column_mapping)
    deliveries = Deliveries(records, "delivered_at")
    cleaned = orders_from_feed(records).withColumnRenamed(
        "_ingested_at", "delivered_at"
    )
    legacy_orders, rejected_count, _ = run_concurrently(
        lake.spark,
        lambda: materialize(_to_storage_schema(cleaned, "legacy")),
        lambda: deliveries.quarantine(lake.rejected_legacy_orders, invalid_orders),
        lambda: insert_missing_rows(
            lake.all_orders, _to_storage_schema(history, "history"), ["order_id"]
        ),
    )
    added_count = insert_missing_rows(lake.all_orders, legacy_orders, ["order_id"])
    return report(
        "legacy backfill",
        added=added_count,
        already_present=legacy_orders.count() - added_count,
        rejected=rejected_count,
    )


def _to_storage_schema(orders: DataFrame, origin: str) -> DataFrame:
    with_origin = _add_missing_string_columns(orders, "shipping_address").withColumn(
        "origin", F.lit(origin)
    )
    return with_origin.select(*COLUMNS).withColumns(order_month_columns())


def _add_missing_string_columns(df: DataFrame, *columns: str) -> DataFrame:
    missing_columns = [name for name in columns if name not in df.columns]
    return df.withColumns(dict.fromkeys(missing_columns, F.lit(None).cast("string")))
