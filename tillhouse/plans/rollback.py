"""Roll back one day's order deliveries and restore the versions they replaced.

Each table is updated atomically, and each step derives its work from the current table state, so
an interrupted rollback can be completed by rerunning it.
"""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.batch import Report, report
from tillhouse.gold import fact_sales
from tillhouse.gold.daily_summary import refresh_summary
from tillhouse.operators.best import greatest_per_key
from tillhouse.operators.lookup import lookup
from tillhouse.operators.upsert import delete_and_insert
from tillhouse.silver.orders import get_latest_orders
from tillhouse.silver.refinery import add_processing_metadata
from tillhouse.sources.extracts import empty_extract
from tillhouse.storage.lake import Lake
from tillhouse.storage.scratch import materialize
from tillhouse.storage.table import Table

_REPORT_COLUMNS = ("date_key", "status", "net_amount")


def roll_back_delivery(
    lake: Lake, ingestion_date: date, history: DataFrame, *, as_of: bool = False
) -> tuple[DataFrame, Report]:
    """Revert one day's deliveries in Silver, the sales fact table and the daily summary.

    The raw rows move to the withdrawn orders table, which prevents them from being reloaded.
    ``history`` holds the orders imported into the fact table, which are never withdrawn. Returns
    each withdrawn sale with its restored version, if any, and the job metrics.
    """
    batch_id = f"rollback-{ingestion_date}"
    _withdraw_deliveries(lake, ingestion_date)
    _restore_silver(lake, ingestion_date, batch_id)
    withdrawn, restored = _restore_sales(lake, ingestion_date, history, batch_id, as_of)
    if lake.daily_sales.exists():
        refresh_summary(lake, history)

    old_values = withdrawn.select(
        "order_id", *(F.col(name).alias(f"old_{name}") for name in _REPORT_COLUMNS)
    )
    new_columns = (
        F.col(name).alias(f"new_{name}") for name in (*_REPORT_COLUMNS, "delivered_at")
    )
    changes = old_values.join(
        restored.select("order_id", *new_columns), "order_id", "left"
    )
    outcome = F.when(F.col("new_delivered_at").isNull(), "removed").otherwise(
        "restored"
    )
    restored_count = restored.count()
    metrics = report(
        "rollback", restored=restored_count, removed=withdrawn.count() - restored_count
    )
    return (
        changes.select("order_id", outcome.alias("outcome"), *changes.columns[1:]),
        metrics,
    )


def _withdraw_deliveries(lake: Lake, ingestion_date: date) -> None:
    snapshot = lake.bronze_orders.snapshot()
    partition = {(str(ingestion_date),)}
    to_withdraw = snapshot.only(partition)
    withdrawn = lake.withdrawn_orders.snapshot().only(partition)
    if to_withdraw.folders:
        rows = to_withdraw.read()
        lake.withdrawn_orders.append(
            rows.exceptAll(withdrawn.read()) if withdrawn.folders else rows
        )
        snapshot.table.publish(
            snapshot.only(()).read(), keep=snapshot.without(to_withdraw)
        )


def _restore_silver(lake: Lake, ingestion_date: date, batch_id: str) -> None:
    snapshot = lake.silver_orders.snapshot()
    stale = materialize(
        snapshot.read().where(F.to_date("_ingested_at") == ingestion_date)
    )
    if not (partitions := snapshot.table.partitions_of(stale)):
        return
    order_ids = stale.select("order_id")
    run_number = snapshot.notes["runs"] + 1
    bronze = lake.bronze_orders.read().withColumn("order_id", F.trim("order_id"))
    previous = get_latest_orders(
        lookup(bronze, {"order_id": order_ids}, ["_row_hash"], "left_semi")
    )
    restored = previous.join(stale.select("order_id", "first_run"), "order_id")
    restored = add_processing_metadata(
        restored.withColumn("last_run", F.lit(run_number)), batch_id
    )
    delete_and_insert(
        snapshot,
        partitions,
        order_ids,
        restored,
        {"runs": run_number, "batch_id": batch_id},
    )


def _restore_sales(
    lake: Lake, ingestion_date: date, history: DataFrame, batch_id: str, as_of: bool
) -> tuple[DataFrame, DataFrame]:
    """Roll back the sales fact table and return the removed rows and their replacements."""
    snapshot = lake.fact_sales.snapshot()
    is_from_feed = F.col("batch_id") != fact_sales.HISTORY_BATCH_ID
    stale = materialize(
        snapshot.read().where(
            is_from_feed & (F.to_date("delivered_at") == ingestion_date)
        )
    )
    order_ids = stale.select("order_id")

    def read_dimension(dimension: Table, extract_name: str) -> DataFrame:
        return (
            dimension.read()
            if dimension.exists()
            else empty_extract(lake.spark, extract_name)
        )

    delivered = fact_sales.build_sales_facts(
        lake.silver_orders.read().join(order_ids, "order_id", "left_semi"),
        read_dimension(lake.dim_customer, "prior_dim_customer"),
        read_dimension(lake.dim_product, "prior_dim_product"),
        as_of=as_of,
    )
    imported = fact_sales.with_measures(
        history.join(order_ids, "order_id", "left_semi")
    )
    versions = fact_sales.with_audit_columns(delivered, batch_id).unionByName(
        fact_sales.with_audit_columns(imported, fact_sales.HISTORY_BATCH_ID)
    )
    candidates = versions.withColumn("from_feed", is_from_feed)
    restored = greatest_per_key(candidates, ["order_id"], ["delivered_at", "from_feed"])
    restored = materialize(restored.drop("from_feed"))
    if partitions := snapshot.table.partitions_of(stale):
        delete_and_insert(snapshot, partitions, order_ids, restored)
    return stale, restored
