"""Silver orders: the latest version of each order, typed, with derived amounts and date fields."""

from collections.abc import Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.bronze.landing import AUDIT_COLUMNS
from tillhouse.bronze.orders import valid_orders
from tillhouse.functions.dates import date_key, order_month_columns
from tillhouse.functions.hashing import fingerprint
from tillhouse.functions.money import order_amounts
from tillhouse.functions.parsing import (
    read_discount,
    read_integer,
    read_price,
    read_timestamp,
)
from tillhouse.functions.text import standard_status
from tillhouse.operators.best import greatest_per_key
from tillhouse.operators.in_place import filter_in_place
from tillhouse.operators.placement import rebalance_by_partition
from tillhouse.operators.skew import is_broadcastable
from tillhouse.silver.refinery import Refinery, add_processing_metadata
from tillhouse.sources.schemas import ORDER_FIELDS
from tillhouse.storage.lake import ORDER_MONTH_PARTITION_COLUMNS, Lake
from tillhouse.storage.table import Table

ORDER_KEY = ("order_id",)

# Keep the most recently ingested version. The row hash breaks ties deterministically.
PRECEDENCE = ("_ingested_at", "_row_hash")

# An order is on time if it is ingested at most this many days after its order date.
_ON_TIME_DAYS = 2

COLUMNS = (
    "order_id",
    "customer_id",
    "product_id",
    "order_date",
    "order_date_key",
    "order_year",
    "order_month",
    "order_day",
    "quantity",
    "unit_price",
    "discount_pct",
    "discount_amount",
    "gross_amount",
    "net_amount",
    "shipping_address",
    "status",
    *AUDIT_COLUMNS,
    "_row_hash",
)


def clean_orders(bronze: DataFrame) -> DataFrame:
    """Clean Bronze rows and derive the Silver columns, keeping superseded versions."""
    return _cast_and_derive_columns(_trim_ids(bronze))


def get_latest_orders(bronze: DataFrame, key: Sequence[str] = ORDER_KEY) -> DataFrame:
    """Return the latest cleaned row per order. For multi-line orders, add ``product_id`` to ``key``."""
    return _cast_and_derive_columns(
        greatest_per_key(_trim_ids(bronze), key, PRECEDENCE)
    ).select(*COLUMNS)


def latest_orders_by_day(
    bronze: DataFrame, key: Sequence[str] = ORDER_KEY
) -> DataFrame:
    """Like ``get_latest_orders``, for stored Bronze rows to be written partitioned by order date.

    Deduplication uses only the key and precedence columns. Each Bronze file covers one ingestion
    day, so its on-time orders span few partitions and are written without a shuffle. Only the
    remaining orders are shuffled.
    """
    if is_broadcastable(bronze):
        return rebalance_by_partition(
            get_latest_orders(bronze, key), F.col("order_date_key")
        )

    def deduplicate(df: DataFrame) -> DataFrame:
        # The binary hash sorts the same as the hex string and is half the size.
        versions = _trim_ids(df).withColumn("_row_hash", F.unhex("_row_hash"))
        return greatest_per_key(versions, key, PRECEDENCE)

    records = filter_in_place(bronze, deduplicate)
    order_date = F.to_date(read_timestamp("order_date"))
    is_on_time = (
        F.datediff("_ingested_at", order_date)
        .between(0, _ON_TIME_DAYS)
        .eqNullSafe(True)
    )
    # The hash makes up half of each row, so drop it before the shuffle and recompute it after.
    late_orders = rebalance_by_partition(
        records.where(~is_on_time).drop("_row_hash"), order_date
    )
    late_orders = late_orders.withColumn("_row_hash", fingerprint(ORDER_FIELDS))
    return clean_orders(records.where(is_on_time).unionByName(late_orders)).select(
        *COLUMNS
    )


def orders_from_feed(records: DataFrame) -> DataFrame:
    """Transform raw order records into Silver rows without writing intermediate tables."""
    return get_latest_orders(valid_orders(records))


def build_silver_orders_job(lake: Lake, key: Sequence[str] = ORDER_KEY) -> Refinery:
    """Build the job that maintains the Silver orders table."""
    transform = partial(latest_orders_by_day, key=key)
    return Refinery(
        lake.bronze_orders,
        lake.silver_orders,
        transform,
        key,
        PRECEDENCE,
        lays_out=True,
    )


def reprocess_day(lake: Lake, processing_date: date, batch_id: str) -> Table:
    """Reprocess the Bronze orders of one processing date into a separate Silver table."""
    bronze = lake.bronze_orders.snapshot().only({(str(processing_date),)}).read()
    table = lake.table(
        f"silver/orders_of_{processing_date:%Y%m%d}", ORDER_MONTH_PARTITION_COLUMNS
    )
    table.replace(add_processing_metadata(get_latest_orders(bronze), batch_id))
    return table


def _trim_ids(bronze: DataFrame) -> DataFrame:
    id_columns = ("order_id", "customer_id", "product_id")
    return bronze.withColumns({name: F.trim(name) for name in id_columns})


def _cast_and_derive_columns(df: DataFrame) -> DataFrame:
    parsed_columns = {
        "order_date": read_timestamp("order_date"),
        "quantity": read_integer("quantity"),
        "unit_price": read_price("unit_price"),
        "discount_pct": read_discount("discount_pct"),
        "status": standard_status("status"),
    }
    derived_columns = {
        "order_date_key": date_key("order_date"),
        "order_day": F.dayofmonth("order_date"),
        **order_month_columns(),
        **order_amounts(),
    }
    return df.withColumns(parsed_columns).withColumns(derived_columns)
