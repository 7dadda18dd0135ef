"""Sales fact table with one row per order, regardless of status.

Each row also stores the customer and product natural keys, so surrogate keys can be repaired later,
and the record's delivery timestamp, which determines the latest version of an order.
"""

from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.batch import Report, report
from tillhouse.functions import money
from tillhouse.functions.dates import date_key, order_month_columns
from tillhouse.gold.dim_customer import get_current_versions
from tillhouse.gold.keys import UNKNOWN_KEY
from tillhouse.operators.as_of import DimensionVersions
from tillhouse.operators.lookup import lookup
from tillhouse.operators.placement import rebalance_by_partition
from tillhouse.operators.skew import is_broadcastable
from tillhouse.operators.upsert import insert_missing_rows, upsert
from tillhouse.session import run_concurrently
from tillhouse.storage.lake import Lake
from tillhouse.storage.progress import PendingChanges, get_pending_changes

COLUMNS = (
    "customer_key",
    "product_key",
    "date_key",
    "order_id",
    "quantity",
    "unit_price",
    "discount_pct",
    "discount_amount",
    "gross_amount",
    "net_amount",
    "tax_amount",
    "order_date",
    "order_year",
    "order_month",
    "status",
)
SOURCE_COLUMNS = ("customer_id", "product_id", "delivered_at")

# Batch ID for imported historical facts, which bypass Silver.
HISTORY_BATCH_ID = "history"

# Silver order columns required to build a fact row.
ORDER_COLUMNS = (
    "order_id",
    "customer_id",
    "product_id",
    "order_date",
    "quantity",
    "unit_price",
    "discount_pct",
    "status",
    "_ingested_at",
)


def with_measures(keyed_orders: DataFrame) -> DataFrame:
    """Derive measures and date columns for typed orders that have customer and product keys."""
    derived_cols = {
        "date_key": date_key("order_date"),
        **order_month_columns(),
        **money.order_amounts(),
        "tax_amount": money.tax(money.net()).cast("decimal(28,8)"),
    }
    return keyed_orders.withColumns(derived_cols).select(*COLUMNS, *SOURCE_COLUMNS)


def with_current_keys(
    orders: DataFrame, dim_customer: DataFrame, dim_product: DataFrame
) -> DataFrame:
    """Add the surrogate keys of each order's product and current customer version."""
    key_lookups = _current_key_lookups(dim_customer, dim_product)
    return lookup(orders, key_lookups, ["order_id"]).fillna(
        UNKNOWN_KEY, ["customer_key", "product_key"]
    )


def with_customer_as_of_order(
    orders: DataFrame, dim_customer: DataFrame, extra_cols: Sequence[str] = ()
) -> DataFrame:
    """Look up ``customer_key`` and ``extra_cols`` with a point-in-time join on the order date.

    ``match_type`` is "valid", "earliest" (the order predates all versions) or "unknown" (no match).
    """
    required_cols = (
        "customer_id",
        "customer_key",
        "effective_date",
        "expiry_date",
        *extra_cols,
    )
    versions = DimensionVersions(
        dim_customer.select(*required_cols), member="customer_id", key="customer_key"
    )
    dated_orders = orders.drop("customer_key").withColumn(
        "_day", F.to_date("order_date")
    )
    joined = versions.join_as_of(dated_orders, "_day", spread_by=["order_id"])
    return joined.fillna({"customer_key": UNKNOWN_KEY, "match_type": "unknown"}).drop(
        "_day"
    )


def with_product_key(orders: DataFrame, dim_product: DataFrame) -> DataFrame:
    """Look up ``product_key`` by ``product_id``."""
    key_lookups = {"product_id": dim_product.select("product_id", "product_key")}
    joined = lookup(orders.drop("product_key"), key_lookups, ["order_id"])
    return joined.fillna(UNKNOWN_KEY, ["product_key"])


def with_dimension_keys(
    orders: DataFrame, dim_customer: DataFrame, dim_product: DataFrame, *, as_of: bool
) -> DataFrame:
    """Add the product key and either the point-in-time (``as_of``) or current customer key."""
    if as_of:
        return with_customer_as_of_order(
            with_product_key(orders, dim_product), dim_customer
        )
    return with_current_keys(orders, dim_customer, dim_product)


def build_sales_facts(
    silver_orders: DataFrame,
    dim_customer: DataFrame,
    dim_product: DataFrame,
    *,
    as_of: bool = False,
    by_day: bool = False,
) -> DataFrame:
    """Build fact rows from Silver orders, using current or point-in-time customer keys.

    With ``by_day``, input partitioned by day (as stored orders are) keeps that partitioning.
    """
    orders = _select_order_columns(silver_orders)
    order_day = F.to_date("order_date")
    if as_of or not by_day:
        keyed = with_dimension_keys(orders, dim_customer, dim_product, as_of=as_of)
        return with_measures(
            rebalance_by_partition(keyed, order_day) if by_day else keyed
        )

    key_lookups = _current_key_lookups(dim_customer, dim_product)
    if shuffle_lookups := {
        join_key: df for join_key, df in key_lookups.items() if not is_broadcastable(df)
    }:
        # These joins shuffle the orders, so repartition by day before more columns widen the rows.
        orders = rebalance_by_partition(
            lookup(orders, shuffle_lookups, ["order_id"]), order_day
        )
    broadcast_lookups = {
        join_key: df
        for join_key, df in key_lookups.items()
        if join_key not in shuffle_lookups
    }
    keyed = lookup(orders, broadcast_lookups, ["order_id"]).fillna(
        UNKNOWN_KEY, ["customer_key", "product_key"]
    )
    return with_measures(keyed)


def rebuild_fact_sales(lake: Lake, batch_id: str, *, as_of: bool = False) -> Report:
    """Rebuild the fact table from Silver orders and the customer and product dimensions.

    Imported history cannot be rebuilt from Silver, so if the table contains any, all Silver orders
    are upserted instead.
    """
    pending = get_pending_changes(lake.silver_orders, lake.fact_sales)
    silver_orders = pending.source.read()
    dimensions = lake.dim_customer.read(), lake.dim_product.read()
    facts = build_sales_facts(silver_orders, *dimensions, as_of=as_of, by_day=True)
    progress = _progress_metadata(pending)
    if lake.fact_sales.snapshot().notes.get("has_history"):
        return upsert_fact_sales(
            lake,
            facts,
            batch_id,
            progress,
            versions=_select_order_columns(silver_orders),
        )
    rows_processed, rows_written = run_concurrently(
        lake.spark,
        silver_orders.count,
        lambda: lake.fact_sales.replace(
            with_audit_columns(facts, batch_id), progress, gather=False
        ),
    )
    return report(
        lake.fact_sales.name, rows_processed=rows_processed, rows_written=rows_written
    )


def catch_up_fact_sales(lake: Lake, batch_id: str, *, as_of: bool = False) -> Report:
    """Incrementally upsert Silver orders that changed since the last fact table load.

    All other fact rows keep their existing keys, and imported history is preserved.
    """
    pending = get_pending_changes(lake.silver_orders, lake.fact_sales)
    last_processed_run = lake.fact_sales.snapshot().notes.get("silver_run", 0)
    changed_orders = pending.added.read().where(F.col("last_run") > last_processed_run)
    dimensions = lake.dim_customer.read(), lake.dim_product.read()
    facts = build_sales_facts(changed_orders, *dimensions, as_of=as_of, by_day=True)
    return upsert_fact_sales(
        lake,
        facts,
        batch_id,
        _progress_metadata(pending),
        versions=_select_order_columns(changed_orders),
    )


def import_history(lake: Lake, history: DataFrame) -> Report:
    """Backfill historical orders that already have surrogate keys, skipping existing orders."""
    facts = with_audit_columns(with_measures(history), HISTORY_BATCH_ID)
    rows_added = insert_missing_rows(
        lake.fact_sales, facts, ["order_id"], {"has_history": True}
    )
    return report(lake.fact_sales.name, rows_added=rows_added)


def upsert_fact_sales(
    lake: Lake,
    facts: DataFrame,
    batch_id: str,
    metadata: Mapping[str, Any] | None = None,
    *,
    versions: DataFrame | None = None,
) -> Report:
    """Upsert fact rows, skipping orders whose existing row has a later ``delivered_at``.

    Only day partitions that gain or lose a row are rewritten. If ``facts`` is partitioned by day,
    ``versions`` can supply a DataFrame of its ``order_id`` and ``delivered_at`` (see ``upsert``).
    """
    counts = upsert(
        lake.fact_sales,
        with_audit_columns(facts, batch_id),
        ["order_id"],
        ["delivered_at"],
        ties_replace=True,
        keep_stored=["created_at", "first_batch_id"],
        notes=metadata,
        versions=versions,
    )
    unchanged_count = lake.fact_sales.read().count() - sum(counts.values())
    return report(lake.fact_sales.name, **counts, kept=unchanged_count)


def merge_action(batch_id: str) -> Column:
    """Label each fact row as inserted, updated or kept by the latest batch."""
    return (
        F.when(F.col("first_batch_id") == batch_id, "inserted")
        .when(F.col("batch_id") == batch_id, "updated")
        .otherwise("kept")
    )


def _select_order_columns(silver_orders: DataFrame) -> DataFrame:
    return silver_orders.select(*ORDER_COLUMNS).withColumnRenamed(
        "_ingested_at", "delivered_at"
    )


def _current_key_lookups(
    dim_customer: DataFrame, dim_product: DataFrame
) -> dict[str, DataFrame]:
    return {
        "customer_id": get_current_versions(dim_customer).select(
            "customer_id", "customer_key"
        ),
        "product_id": dim_product.select("product_id", "product_key"),
    }


def _progress_metadata(pending: PendingChanges) -> dict[str, Any]:
    return {**pending.notes, "silver_run": pending.source.notes.get("runs", 0)}


def with_audit_columns(facts: DataFrame, batch_id: str) -> DataFrame:
    batch_id_col = F.lit(batch_id)
    return facts.withColumns(
        {
            "created_at": F.current_timestamp(),
            "first_batch_id": batch_id_col,
            "batch_id": batch_id_col,
        }
    )
