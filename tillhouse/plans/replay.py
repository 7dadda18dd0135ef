"""Replay rejected order records that pass validation after a known repair.

The dead-letter table is never modified. Each recovered record is appended, with its original and
repaired values, to a table that Bronze reads incrementally, so an interrupted replay can be rerun.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.batch import Report, report
from tillhouse.bronze.orders import invalid_orders, reject_reason, valid_orders
from tillhouse.operators.lookup import lookup
from tillhouse.operators.upsert import prefilter_by_keys
from tillhouse.silver.orders import PRECEDENCE, build_silver_orders_job
from tillhouse.sources.extracts import empty_extract
from tillhouse.sources.schemas import ORDER_FIELDS
from tillhouse.storage.lake import Lake
from tillhouse.storage.progress import get_pending_changes
from tillhouse.storage.scratch import materialize, materialize_with_metrics

_REPORT_COLUMNS = (
    "order_date",
    "quantity",
    "unit_price",
    "net_amount",
    "status",
    *PRECEDENCE,
)


def build_format_repairs() -> dict[str, Column]:
    """Return repairs for prices with a "$" or decimal comma, and timestamps with "/" or "T"."""
    stripped_price = F.translate("unit_price", "$", "")
    return {
        "unit_price": F.regexp_replace(stripped_price, r",(?=[0-9]{2}\z)", "."),
        "order_date": F.translate("order_date", "/T", "- "),
    }


def still_rejected(lake: Lake) -> DataFrame:
    """Return the dead-letter rows that no replay has recovered."""
    if not lake.rejected_orders.exists():
        return invalid_orders(empty_extract(lake.spark, "order_feed"))
    rejected = lake.rejected_orders.read()
    if not lake.recovered_orders.exists():
        return rejected
    return rejected.exceptAll(lake.recovered_orders.read().select("rejected.*"))


def replay_rejected(
    lake: Lake, repairs: Mapping[str, Column], batch_id: str
) -> tuple[DataFrame, Report]:
    """Repair rejected records and load those that become valid into Bronze and Silver.

    ``repairs`` maps field names to replacement expressions. Records keep their original delivery
    timestamp, so they never overwrite a later version. Withdrawn deliveries are excluded.
    Returns the outcome for each affected order and the job metrics.
    """
    silver_job = build_silver_orders_job(lake)
    silver_job.catch_up(batch_id)
    silver_before = lake.silver_orders.read()

    rejected = still_rejected(lake)
    repaired = rejected.withColumn("rejected", F.struct(*rejected.columns)).withColumns(
        {**repairs}
    )
    is_recoverable = reject_reason().isNull()
    if lake.withdrawn_orders.exists():
        delivery_key = ("_ingested_at", "_file_name")
        withdrawn = materialize(
            lake.withdrawn_orders.read().groupBy(*delivery_key).count()
        )
        repaired = lookup(repaired, {delivery_key: withdrawn}, ["order_id"])
        is_recoverable &= F.col("count").isNull()
    recovered, metrics = materialize_with_metrics(
        repaired,
        keep=is_recoverable,
        recovered=F.count_if(is_recoverable),
        still_rejected=F.count_if(~is_recoverable),
    )
    if metrics["recovered"]:
        lake.recovered_orders.append(recovered.select(*ORDER_FIELDS, "rejected"))
    _ingest_recovered_orders(lake)
    silver_job.catch_up(batch_id)

    orders = recovered.groupBy(F.trim("order_id").alias("order_id"))
    orders = materialize(orders.agg(F.count("*").alias("recovered_rows")))
    return _classify_outcomes(orders, silver_before, lake.silver_orders.read()), report(
        "replay", **metrics
    )


def _ingest_recovered_orders(lake: Lake) -> None:
    if pending := get_pending_changes(lake.recovered_orders, lake.bronze_orders):
        delivery_columns = {
            "file_name": F.col("rejected._file_name"),
            "delivered_at": F.col("rejected._ingested_at"),
        }
        records = pending.new_rows().withColumns(delivery_columns)
        lake.bronze_orders.append(valid_orders(records), pending.notes)


def _classify_outcomes(
    orders: DataFrame, before: DataFrame, after: DataFrame
) -> DataFrame:
    order_ids = orders.select("order_id")
    version = F.struct(*PRECEDENCE)
    previous = prefilter_by_keys(
        before.select("order_id", version.alias("earlier")), order_ids
    )
    outcome = (
        F.when(F.col("earlier").isNull(), "inserted")
        .when(F.col("earlier") != version, "replaced")
        .otherwise("kept")
    )
    joined = orders.join(prefilter_by_keys(after, order_ids), "order_id").join(
        previous, "order_id", "left"
    )
    return joined.select(
        "order_id", "recovered_rows", outcome.alias("outcome"), *_REPORT_COLUMNS
    )
