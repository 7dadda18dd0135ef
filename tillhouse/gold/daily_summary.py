"""Daily sales summary, built from the order history and refreshed incrementally from Silver."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.batch import Report, report
from tillhouse.functions.dates import date_key
from tillhouse.functions.money import SALES_TOTAL_COLUMNS, sales_totals, summed
from tillhouse.operators.upsert import prefilter_by_keys
from tillhouse.storage.lake import Lake
from tillhouse.storage.progress import INITIAL_PROGRESS, get_pending_changes
from tillhouse.storage.scratch import materialize
from tillhouse.storage.table import Table

_SALE_COLUMNS = ("order_date", "quantity", "unit_price", "discount_pct")
ORDER_COLUMNS = ("order_id", "_ingested_at", *_SALE_COLUMNS)


def compute_daily_totals(orders: DataFrame) -> DataFrame:
    """Aggregate sales totals by order date."""
    return orders.groupBy(date_key("order_date").alias("date_key")).agg(*sales_totals())


def compute_daily_deltas(history: DataFrame, changes: DataFrame) -> DataFrame:
    """Compute daily deltas from added (``sign`` 1) and removed (``sign`` -1) Silver orders.

    A Silver order is ignored if the history has a more recently delivered version. Otherwise the
    superseded version is subtracted from the totals for its own order date, which may differ.
    """
    existing = history.select(
        "order_id", "delivered_at", F.struct(*_SALE_COLUMNS).alias("stored")
    )
    existing = prefilter_by_keys(existing, changes.select("order_id"))
    applicable_changes = changes.join(existing, "order_id", "left").where(
        F.col("delivered_at").isNull()
        | (F.col("_ingested_at") >= F.col("delivered_at"))
    )
    sign = F.col("sign")
    adjustments = applicable_changes.select(
        F.stack(F.lit(2), sign, F.struct(*_SALE_COLUMNS), -sign, "stored").alias(
            "sign", "sale"
        )
    )
    signed_sales = adjustments.where(F.col("sale").isNotNull()).select("sign", "sale.*")
    return (
        signed_sales.withColumn("quantity", F.col("quantity").cast("bigint") * sign)
        .groupBy(date_key("order_date").alias("date_key"))
        .agg(*sales_totals(order_count=F.sum(sign)))
    )


def rebuild_summary(lake: Lake, history: DataFrame) -> Report:
    """Rebuild the summary from the order history and reset its incremental progress."""
    metadata = dict.fromkeys(lake.daily_sales.snapshot().notes, INITIAL_PROGRESS)
    day_count = lake.daily_sales.replace(compute_daily_totals(history), metadata)
    return report(lake.daily_sales.name, days=day_count)


def refresh_summary(
    lake: Lake, history: DataFrame, orders: Table | None = None
) -> Report:
    """Incrementally apply changes to Silver orders since the last refresh.

    Only added or removed folders are read, and nothing is double-counted. Pass ``orders`` to use
    a different source table that has the ``ORDER_COLUMNS``.
    """
    table = lake.daily_sales
    if not table.exists():
        rebuild_summary(lake, history)
    pending = get_pending_changes(orders or lake.silver_orders, table)
    if not pending:
        return report(table.name, versions_applied=0)
    changes = pending.signed_rows().select(*ORDER_COLUMNS, "sign")
    if pending.dropped.folders:
        net_changes = changes.groupBy(*ORDER_COLUMNS).agg(F.sum("sign").alias("sign"))
        changes = materialize(net_changes.where(F.col("sign") != 0))
    combined = table.read().unionByName(compute_daily_deltas(history, changes))
    totals = combined.groupBy("date_key").agg(*summed(*SALES_TOTAL_COLUMNS))
    table.replace(totals.where(F.col("order_count") > 0), pending.notes)
    return report(table.name, versions_applied=changes.count())
